"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

The corpus is partitioned into shards and the queries into blocks, both of bounded size. Each task runs one block
against one shard's inverted index. Neither side is collected or broadcast. Spark then merges the per-shard results.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import lengths_to_offsets
from riskframe.operators.ranking import top_k

_LONG = np.iinfo(np.int64)


def quantized_terms(vector: Column | str, scale: int) -> Column:
    """Quantize a dense vector to a map of dimension to floor(scale * x), or null if any value is null or non-finite."""
    is_valid = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    entries = F.transform(
        vector,
        lambda x, dimension: F.struct(dimension, F.floor(x.cast("double") * scale)),
    )
    return F.when(is_valid, F.map_from_entries(entries))


def find_top_k_matches(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    key: str = "vec_id",
    terms: str = "terms",
    shard_rows: int = 8192,
    block_rows: int = 4096,
) -> DataFrame:
    """Return up to `k` top-scoring corpus rows per query, as `query_id`, `rank`, `match_id` and `score`.

    Both inputs need an integer `key` column and a `terms` column mapping terms of any type to signed integer weights.
    Other columns are not read. The score is the inner product, so a row that shares no terms with the query scores 0
    and remains a candidate. Ties are broken by the smaller key, and a query never matches its own key.

    Rows with a null key or map are dropped, and null weights are treated as 0. Rows are deduplicated by key,
    independently of input order. Scores are clamped to 64 bits. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_shards = max(1, math.ceil(corpus.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    query_blocks_df = _partition_vectors(
        queries, key, terms, "block", num_blocks
    ).withColumn("shard", _explode_partition_ids(num_shards))
    corpus_shards_df = _partition_vectors(
        corpus, key, terms, "shard", num_shards
    ).withColumn("block", _explode_partition_ids(num_blocks))
    candidates_df = (
        query_blocks_df.groupBy("block", "shard")
        .cogroup(corpus_shards_df.groupBy("block", "shard"))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k),
            "query_id long, match_id long, score long",
        )
    )
    top_matches_df = top_k(
        candidates_df, ["query_id"], [F.desc("score"), "match_id"], k
    )
    return top_matches_df.select(
        "query_id", F.col("place").alias("rank"), "match_id", "score"
    )


def _partition_vectors(
    df: DataFrame, key: str, terms: str, partition_col: str, num_partitions: int
) -> DataFrame:
    """Deduplicate vectors by key, convert them to arrays of term hashes and weights, and assign hash partition ids."""
    vector = F.struct(
        F.transform(
            F.map_keys(terms), lambda term: F.xxhash64(term.cast("string"))
        ).alias("terms"),
        F.transform(
            F.map_values(terms),
            lambda weight: F.coalesce(weight.cast("long"), F.lit(0)),
        ).alias("weights"),
    )
    valid_df = df.filter(df[key].isNotNull() & df[terms].isNotNull())
    vectors_df = valid_df.groupBy(df[key].cast("long").alias("id")).agg(
        F.min(vector).alias("vector")
    )
    return vectors_df.select(
        "id",
        "vector.*",
        F.pmod(F.xxhash64("id"), F.lit(num_partitions))
        .cast("int")
        .alias(partition_col),
    )


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = []
    if block.num_rows and shard.num_rows:
        index = ShardIndex(shard)
        for query_id, terms, weights in zip(
            block["id"].to_pylist(), block["terms"], block["weights"]
        ):
            matches = index.search(
                terms.values.to_numpy(), weights.values.to_numpy(), k + 1
            )
            results += [
                (query_id, match_id, score)
                for match_id, score in matches
                if match_id != query_id
            ][:k]
    return pa.table(
        list(np.array(results, np.int64).reshape(-1, 3).T),
        ["query_id", "match_id", "score"],
    )


class ShardIndex:
    """Inverted index over a table of `id`, `terms` and `weights`, with each term's posting list and min/max weights."""

    def __init__(self, shard: pa.Table):
        shard = shard.sort_by("id")
        lengths = pc.list_value_length(shard["terms"]).to_numpy()
        self._ids = shard["id"].to_numpy()
        self._row_offsets = lengths_to_offsets(lengths)
        self._weights = pc.list_flatten(shard["weights"]).to_numpy()
        self._terms, self._slots = np.unique(
            pc.list_flatten(shard["terms"]).to_numpy(), return_inverse=True
        )

        rows = np.repeat(np.arange(len(lengths)), lengths)
        term_order = np.argsort(self._slots, kind="stable")
        self._posted_rows, self._posted_weights = (
            rows[term_order],
            self._weights[term_order],
        )
        self._term_offsets = lengths_to_offsets(np.bincount(self._slots))
        weight_order = np.lexsort((self._weights, self._slots))
        min_max_indices = weight_order[
            np.stack([self._term_offsets[:-1], self._term_offsets[1:] - 1])
        ]
        self._extreme_rows, self._extreme_weights = (
            rows[min_max_indices],
            self._weights[min_max_indices],
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> list[tuple[int, int]]:
        """Return the top `k` (id, score) pairs for a query."""
        term_ids, is_indexed = _search_sorted(self._terms, terms)
        term_ids = term_ids[is_indexed]
        weights = weights[is_indexed]
        abs_score_bound = np.abs(
            self._extreme_weights[:, term_ids].astype(float) * weights
        ).sum()
        weights = weights.astype(object) if abs_score_bound > _LONG.max / 2 else weights

        # A term's upper bound uses its maximum posting weight if the query weight is positive, otherwise its minimum.
        extreme_indices = (weights > 0).astype(int)
        upper_bounds = np.maximum(
            weights * self._extreme_weights[extreme_indices, term_ids], 0
        )
        seed_rows = np.union1d(
            self._extreme_rows[extreme_indices, term_ids],
            np.arange(min(k, len(self._ids))),
        )
        bound_order = np.argsort(-upper_bounds)
        term_ids = term_ids[bound_order]
        weights = weights[bound_order]
        remaining_bounds = np.append(
            np.cumsum(upper_bounds[bound_order][::-1])[::-1], 0
        )

        # Trailing terms whose combined upper bound is below the threshold are non-essential.
        threshold = self._kth_score(seed_rows, term_ids, weights, k)
        num_essential = int(np.count_nonzero(remaining_bounds[:-1] >= threshold))
        scores = np.zeros(len(self._ids), weights.dtype)
        for i in range(num_essential):
            self._traverse(term_ids[i], weights[i : i + 1], scores)

        top_rows = np.argpartition(scores, max(len(scores) - k, 0))[-k:]
        threshold = max(threshold, self._kth_score(top_rows, term_ids, weights, k))
        rows = np.arange(len(scores))
        for i in range(num_essential, len(term_ids) + 1):
            candidate_indices = np.flatnonzero(
                scores >= threshold - remaining_bounds[i]
            )
            rows = rows[candidate_indices]
            scores = scores[candidate_indices]
            if i < len(term_ids):
                scores += weights[i : i + 1] * self._probe(term_ids[i], rows)
        scores = np.clip(scores, -_LONG.max, _LONG.max)
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return list(
            zip(self._ids[rows[top_indices]].tolist(), scores[top_indices].tolist())
        )

    def _postings(self, term_id: int) -> tuple[np.ndarray, np.ndarray]:
        start, end = self._term_offsets[term_id : term_id + 2]
        return self._posted_rows[start:end], self._posted_weights[start:end]

    def _traverse(self, term_id: int, weight: np.ndarray, scores: np.ndarray) -> None:
        """Add the contributions of a term's full posting list to `scores` in place."""
        rows, posting_weights = self._postings(term_id)
        scores[slice(None) if len(rows) == len(scores) else rows] += (
            weight * posting_weights
        )

    def _probe(self, term_id: int, candidate_rows: np.ndarray) -> np.ndarray:
        """Look up a term's weight in each candidate row, returning 0 where it is absent."""
        rows, posting_weights = self._postings(term_id)
        indices, is_present = _search_sorted(rows, candidate_rows)
        return posting_weights[indices] * is_present

    def _kth_score(
        self, rows: np.ndarray, term_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> int:
        """Return the k-th highest full score among `rows`. Any row that scores lower can be pruned."""
        query_vector = np.zeros(len(self._terms), weights.dtype)
        query_vector[term_ids] = weights
        starts = self._row_offsets[rows]
        lengths = self._row_offsets[rows + 1] - starts
        offsets = lengths_to_offsets(lengths)
        flat_indices = np.repeat(starts - offsets[:-1], lengths) + np.arange(
            offsets[-1]
        )
        prefix_sums = np.append(
            0,
            np.cumsum(
                query_vector[self._slots[flat_indices]] * self._weights[flat_indices]
            ),
        )
        return min(np.sort(np.diff(prefix_sums[offsets]))[-k:][0], _LONG.max)


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's index in a sorted array, and a mask of which targets were found."""
    if not len(sorted_values):
        return np.zeros(len(targets), int), np.zeros(len(targets), bool)
    indices = np.minimum(sorted_values.searchsorted(targets), len(sorted_values) - 1)
    return indices, sorted_values[indices] == targets
