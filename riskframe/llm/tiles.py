"""Tiled similarity search within groups of candidate documents, without materializing every pair as a row.

Each group is split into blocks of bounded weight, and a tile is a pair of blocks. Tiles are processed in two passes:
the first prunes pairs using only signatures, and the second verifies the remaining pairs using their texts. Pairs
already connected within a tile are skipped, so a tile emits fewer links than it has documents.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import blocks, to_byte_buffer, group_batches_by_key
from riskframe.llm.minhash import MinHashConfig
from riskframe.llm.scratch import ScratchDirectory
from riskframe.llm.skew import join_skewed_groups
from riskframe.llm.words import shingle_sets
from riskframe.operators.matrices import to_matrix

# A document's weight is 1, plus 1 per this many shingles, so blocks of long documents hold fewer rows.
_SHINGLES_PER_WEIGHT = 2048
_TILE_KEYS = ["group", "left", "right"]
_ROWS_PER_BATCH = 4096


def find_links_within_groups(
    members: DataFrame,
    candidates: DataFrame,
    config: MinHashConfig,
    block_weight: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return links between labels that connect all similar members with the same `group` and a different `party`.

    `members` must be materialized and have `group`, `node`, `n_shingles`, `party`, `label` and `is_probe`. Non-probe
    members must all share one party; they are never compared with each other, so they add only linear cost.
    `candidates` has the `bands`, `signature` and `text` of each `node`. If a group is an LSH bucket, pairs that also
    match in an earlier band are skipped here and handled by that band's bucket.
    """
    signatures_df = _replicate_to_tiles(members, block_weight, scratch).join(
        candidates.select("node", "bands", "signature"), "node"
    )
    candidate_pairs = _partition_by_tile(signatures_df).mapInArrow(
        lambda batches: _to_record_batches(
            row
            for tile in group_batches_by_key(batches, _TILE_KEYS)
            for row in _find_candidate_pairs(tile, config)
        ),
        "group long, left long, right long, node long, label long, partners array<long>",
    )
    return _partition_by_tile(
        candidate_pairs.join(candidates.select("node", "text"), "node")
    ).mapInArrow(
        lambda batches: _to_record_batches(
            link
            for tile in group_batches_by_key(
                _with_shingle_sets(batches, config), _TILE_KEYS
            )
            for link in _verify_candidate_pairs(tile, config)
        ),
        "child long, parent long",
    )


def _replicate_to_tiles(
    members: DataFrame, block_weight: int, scratch: ScratchDirectory
) -> DataFrame:
    """Replicate each member to its block's tiles. Probe blocks come first, and every tile has at least one."""
    is_probe = F.col("is_probe")
    weight = (1 + F.col("n_shingles") / _SHINGLES_PER_WEIGHT) / block_weight
    layout = members.groupBy("group").agg(
        F.sum(weight).alias("weight"),
        F.ceil(F.sum(F.when(is_probe, weight))).alias("probe_blocks"),
        F.ceil(F.sum(F.when(~is_probe, weight))).alias("other_blocks"),
        F.count("*").alias("members"),
    )
    # Nearly all groups fit in a single block and need no layout.
    large_groups = scratch.store(layout.filter("weight > 1"))
    probe_blocks = F.coalesce("probe_blocks", F.lit(1))
    other_blocks = F.coalesce("other_blocks", F.lit(0))
    member_hash = F.xxhash64("group", "node")
    in_probe_block = is_probe | (other_blocks == 0)
    block = F.when(in_probe_block, F.pmod(member_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(member_hash, other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_probe_block, probe_blocks + other_blocks).otherwise(probe_blocks) - 1,
    )
    return (
        join_skewed_groups(members, large_groups, "group", spread_by="node", how="left")
        .select(
            "group",
            "node",
            "n_shingles",
            "party",
            "label",
            block.alias("block"),
            F.explode(paired_blocks).alias("far"),
        )
        .withColumns(
            {"left": F.least("block", "far"), "right": F.greatest("block", "far")}
        )
        .drop("far")
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        types = {
            name: pa.list_(pa.int64()) if name == "partners" else pa.int64()
            for name in chunk[0]
        }
        yield pa.RecordBatch.from_pylist(chunk, pa.schema(types))


def _find_candidate_pairs(
    tile: pa.RecordBatch, config: MinHashConfig
) -> Iterator[dict]:
    """Yield a row for each member of a candidate pair. Each pair appears in the `partners` of only one member."""
    key = {name: tile[name][0].as_py() for name in _TILE_KEYS}
    nodes, labels, parties, block = (
        tile[name].to_numpy() for name in ("node", "label", "party", "block")
    )
    pair_mask = (block[:, None] != block) | (key["left"] == key["right"])
    pairs = np.argwhere(pair_mask & (parties[:, None] > parties))
    signatures = to_byte_buffer(tile["signature"])[0].reshape(len(tile), -1)
    pairs = config.plausible(pairs, signatures, tile["n_shingles"].to_numpy())
    if not len(pairs):
        return
    bands = to_matrix(tile["bands"])
    earlier_bands = bands[:, : np.argmax(bands[0] == key["group"])]
    pairs = pairs[
        (earlier_bands[pairs[:, 0]] != earlier_bands[pairs[:, 1]]).all(axis=1)
    ]
    offsets = pairs[:, 0].searchsorted(np.arange(len(tile) + 1))
    for row in np.unique(pairs):
        partners = nodes[pairs[offsets[row] : offsets[row + 1], 1]]
        yield {**key, "node": nodes[row], "label": labels[row], "partners": partners}


def _with_shingle_sets(
    batches: Iterable[pa.RecordBatch], config: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        remaining = batch.drop_columns("text")
        for texts in blocks(batch["text"]):
            sets = pa.array(
                shingle_sets(texts, config.shingle_words), pa.list_(pa.uint64())
            )
            yield remaining[: len(texts)].append_column("set", sets)
            remaining = remaining[len(texts) :]


def _verify_candidate_pairs(
    tile: pa.RecordBatch, config: MinHashConfig
) -> Iterator[dict]:
    """Compare full shingle sets and link each label to the smallest in its connected component within the tile."""
    nodes = tile["node"].to_pylist()
    labels = tile["label"].to_numpy()
    row_by_node = {node: row for row, node in enumerate(nodes)}
    values = tile["set"].values.to_numpy()
    offsets = tile["set"].offsets.to_numpy()
    sets = [values[offsets[row] : offsets[row + 1]] for row in range(len(tile))]
    roots = labels.copy()
    for row, partners in enumerate(tile["partners"].to_pylist()):
        partner_rows = np.array([row_by_node[partner] for partner in partners], int)
        unconnected = partner_rows[roots[partner_rows] != roots[row]]
        if len(unconnected):
            roots_to_merge = roots[
                [
                    row,
                    *unconnected[
                        config.linked(sets[row], [sets[other] for other in unconnected])
                    ],
                ]
            ]
            roots[(roots[:, None] == roots_to_merge).any(axis=1)] = roots_to_merge.min()
    for child, parent in set(
        zip(labels[labels != roots].tolist(), roots[labels != roots].tolist())
    ):
        yield {"child": child, "parent": parent}
