"""Approximate k-nearest-neighbour search, at a cost that grows about linearly with the number of points.

Random hyperplanes give each point a hash code, and sorting by code puts close points next to each other (sorting
LSH; Carey et al., 2022). The sorted points are split into equal-sized blocks, so dense clusters and duplicate
points cannot cause task skew. Each block is searched by brute force, and several independent orderings recover
the neighbours that one of them separates. The result is exact if all points fit in one block.

The recall of block search drops as the number of points and dimensions grows. It is therefore estimated against a
full scan for a few hundred sampled query points. While it is below the target, the graph is refined by comparing
neighbours of the same point with one another (NN-Descent; Dong, Charikar and Li, 2011).
"""

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.joins import disable_broadcast
from riskframe.operators.matrices import map_rows, to_matrix
from riskframe.operators.ranking import top_k, with_row_numbers
from riskframe.operators.sampling import sample_rows
from riskframe.session import run_concurrently
from riskframe.sources.storage import materialize

log = logging.getLogger(__name__)

BLOCK_ROWS = 2048
ORDERINGS = 6
WANTED_RECALL = 0.95

_CODE_BITS = 62
_PROBES = 400
_MOST_REFINEMENTS = 12
_LINK_SCHEMA = "id long, neighbour_id long, distance double"


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
    orderings: int = ORDERINGS,
    target_recall: float = WANTED_RECALL,
) -> DataFrame:
    """Return each point's `k` nearest neighbours as `id`, `place` (rank), `neighbour_id` and Euclidean `distance`.

    `points` must have a unique bigint `id` and an array `vector` without nulls; it is read several times. Distances
    are exact, and ties are broken by the smaller id. If `target_recall` is not reached, the estimated recall is
    logged as a warning.
    """
    n_points = points.count()
    n_blocks = math.ceil(n_points / block_rows)
    unbounded = points.select("id", "vector", F.lit(math.inf).alias("radius"))
    if n_blocks <= 1:
        return _select_nearest_edges(
            _search_blocks(unbounded.withColumn("block", F.lit(0)), k), k
        )

    queries = sample_rows(points, "id", _PROBES, seed).toArrow().sort_by("id")
    planes = _sample_hyperplanes(
        to_matrix(queries["vector"].combine_chunks()), orderings, seed
    )
    hashed = points.select(
        "id",
        map_rows(
            partial(_compute_hash_codes, planes=planes), F.col("vector"), "array<long>"
        ).alias("codes"),
    )
    ranked = _rank_by_hash_code(hashed, n_points)
    blocks = ranked.selectExpr(
        "id",
        f"run * {n_blocks}L + floor((place - 1) / {n_points} * {n_blocks}) AS block",
    )
    # Keep more than k neighbours so that refinement has more candidates. Each iteration adds another k.
    n_neighbours = 2 * k
    graph, estimate_recall = run_concurrently(
        lambda: materialize(
            _select_nearest_edges(
                _search_blocks(
                    blocks.join(disable_broadcast(unbounded), "id"), n_neighbours
                ),
                n_neighbours,
            )
        ),
        lambda: _build_recall_estimator(points, queries, k),
    )
    n_refinements = 0
    while (
        recall := estimate_recall(graph)
    ) < target_recall and n_refinements < _MOST_REFINEMENTS:
        ordering = ranked.filter(F.col("run") == n_refinements % orderings)
        graph = materialize(
            _refine_knn_graph(
                graph, points, ordering, n_neighbours, n_neighbours + k, block_rows
            )
        )
        n_neighbours, n_refinements = n_neighbours + k, n_refinements + 1
    level = logging.INFO if recall >= target_recall else logging.WARNING
    log.log(
        level,
        "About %.1f%% of neighbours are true ones after %d refinements",
        100 * recall,
        n_refinements,
    )
    return graph.filter(F.col("place") <= k)


def _rank_by_hash_code(hashed: DataFrame, n_points: int) -> DataFrame:
    """Return the rank (`place`) of each `id` in every ordering (`run`).

    All orderings have the same length, so they are numbered as one sequence. This needs a much smaller offset
    lookup table than numbering by group.
    """
    codes = hashed.selectExpr("id", "posexplode_outer(codes) AS (run, code)")
    numbered = with_row_numbers(codes, [], ["run", "code", "id"])
    return numbered.selectExpr("id", "run", f"(place - 1) % {n_points} + 1 AS place")


def _refine_knn_graph(
    graph: DataFrame,
    points: DataFrame,
    ordering: DataFrame,
    n_neighbours: int,
    new_n_neighbours: int,
    block_rows: int,
) -> DataFrame:
    """Refine the graph by searching blocks of the forward and reverse neighbours of points adjacent in `ordering`."""
    reverse_edges = top_k(
        graph.drop("place"), ["neighbour_id"], ["distance", "id"], n_neighbours
    )
    adjacency = graph.selectExpr("id AS hub", "neighbour_id AS id").union(
        reverse_edges.select("neighbour_id", "id")
    )
    hub_blocks = ordering.selectExpr(
        "id AS hub", f"place div {max(1, block_rows // (4 * n_neighbours))} AS block"
    )
    block_members = (
        adjacency.join(disable_broadcast(hub_blocks), "hub")
        .select("block", "id")
        .distinct()
    )
    # A point just beyond the farthest neighbour may still enter the longer list. Prune the rest before the shuffle.
    radii = graph.groupBy("id").agg((1.05 * F.max("distance")).alias("radius"))
    bounded = disable_broadcast(points.select("id", "vector")).join(radii, "id")
    candidate_edges = _search_blocks(
        block_members.join(disable_broadcast(bounded), "id"), n_neighbours
    )
    return _select_nearest_edges(
        candidate_edges.unionByName(graph.drop("place")), new_n_neighbours
    )


def _search_blocks(blocks: DataFrame, k: int) -> DataFrame:
    return blocks.groupBy("block").applyInArrow(
        lambda block: _search_block(block, k), _LINK_SCHEMA
    )


def _select_nearest_edges(edges: DataFrame, k: int) -> DataFrame:
    deduplicated = (
        edges.repartition("id")
        .groupBy("id", "neighbour_id")
        .agg(F.min("distance").alias("distance"))
    )
    return top_k(deduplicated, ["id"], ["distance", "neighbour_id"], k).select(
        "id", "place", "neighbour_id", "distance"
    )


def _build_recall_estimator(
    points: DataFrame, queries: pa.Table, k: int
) -> Callable[[DataFrame], float]:
    """Compute ground truth for `queries` in one scan and return a function that estimates a graph's recall@k."""
    ids = queries["id"].to_numpy()
    vectors = to_matrix(queries["vector"].combine_chunks())

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            _, distances = _brute_force_knn(vectors, to_matrix(batch["vector"]), k + 1)
            yield pa.record_batch(
                {"id": np.tile(ids, len(distances)), "distance": distances.ravel()}
            )

    # Take k + 1 because each query point is its own nearest match.
    nearest = top_k(
        points.select("vector").mapInArrow(search_batches, "id long, distance double"),
        ["id"],
        ["distance"],
        k + 1,
    )
    radii = dict(nearest.groupBy("id").agg(F.max("distance")).collect())

    def estimate_recall(graph: DataFrame) -> float:
        edges = graph.filter(
            f"place <= {k} AND id IN ({', '.join(map(str, ids))})"
        ).collect()
        return sum(
            edge.distance <= radii[edge.id] * (1 + 1e-9) for edge in edges
        ) / len(edges)

    return estimate_recall


def _sample_hyperplanes(
    samples: np.ndarray, orderings: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normals and offsets of random hyperplanes.

    Each normal is the difference of two sampled points. Offsets are near the median projection for leading bits
    and come from a wider quantile range for later bits.
    """
    rng = np.random.default_rng(seed)
    n_planes = orderings * _CODE_BITS
    normals = (rng.choice(samples, n_planes) - rng.choice(samples, n_planes)).T
    quantile_spread = np.tile(
        np.minimum(0.1 + np.arange(_CODE_BITS) / 32, 0.9), orderings
    )
    ranks = (
        len(samples) * (0.5 + quantile_spread * (rng.random(n_planes) - 0.5))
    ).astype(int)
    return normals, np.sort(samples @ normals, axis=0)[ranks, np.arange(n_planes)]


def _compute_hash_codes(
    vectors: np.ndarray, planes: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    normals, offsets = planes
    bits = (vectors @ normals > offsets).reshape(len(vectors), -1, _CODE_BITS)
    return bits @ (1 << np.arange(_CODE_BITS)[::-1])


def _search_block(block: pa.Table, k: int) -> pa.Table:
    """Return each point's `k` nearest neighbours in the block, limited to those within its `radius`."""
    block = block.sort_by("id")
    ids = block["id"].to_numpy()
    vectors = to_matrix(block["vector"].combine_chunks())
    indices, distances = _brute_force_knn(vectors, vectors, k + 1)
    is_edge = (indices != np.arange(len(ids))) & (
        distances < block["radius"].to_numpy()
    )
    source_ids = np.broadcast_to(ids, indices.shape)
    return pa.table(
        {
            "id": source_ids[is_edge],
            "neighbour_id": ids[indices[is_edge]],
            "distance": distances[is_edge],
        }
    )


def _brute_force_knn(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the `k` vectors nearest to each query, shaped (neighbours, queries)."""
    centroid = vectors.mean(axis=0)
    # Squared distances minus a per-query constant, which does not affect the ranking.
    distance_scores = -2 * (queries - centroid) @ (vectors - centroid).T
    distance_scores += np.square(vectors - centroid).sum(axis=1)
    indices = np.empty((min(k, len(vectors)), len(queries)), dtype=int)
    for rows in indices:
        rows[:] = distance_scores.argmin(axis=1)
        distance_scores[np.arange(len(queries)), rows] = np.inf
    return indices, np.stack(
        [np.linalg.norm(vectors[rows] - queries, axis=1) for rows in indices]
    )
