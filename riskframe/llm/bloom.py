"""A Bloom filter for digests that occur more than once in a table.

Each digest sets one bit in each byte of a single 64-bit word. Two bit planes track the bits set at least once and at
least twice. Partial planes from different tasks can be merged in any order: a bit is set twice if either side set it
twice or both set it once. A duplicate digest always has all its bits in the second plane; a unique one rarely does.

The planes scale with the table and stay distributed. A word can only match a duplicate if every byte has a bit set
twice, so only these candidate words are folded into the broadcast filter. This keeps unique rows from saturating it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import to_byte_buffer
from riskframe.sources.storage import materialize

MAX_FILTER_BYTES = 128 * 1024 * 1024

_WORD_BYTES = 8
# At this sparsity, collisions produce about one false candidate word per 70,000 rows.
_WORDS_PER_ROW = 4
_WORDS_PER_SHARD = 1 << 18


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """Broadcast Bloom filter. `folded` holds the candidate words of a second bit plane of `plane_words` words."""

    folded: Broadcast
    plane_words: int

    def probe(self, digests: pa.Array) -> pa.Array:
        """Return whether each digest may be a duplicate. There are no false negatives."""
        word_indices, masks = _word_indices_and_masks(digests, self.plane_words)
        bitmap = self.folded.value
        return pa.array(bitmap[word_indices % len(bitmap)] & masks == masks)

    def may_repeat(self, digest: Column | str) -> Column:
        """Apply `probe` to a digest column as an Arrow UDF."""
        return F.arrow_udf(lambda digests: self.probe(digests), "boolean")(digest)


def build_duplicate_filter(
    digests_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> DuplicateBloomFilter:
    """Build the filter from a materialized DataFrame with a single column of SHA-256 digests.

    Tasks shuffle only the words they set, and shards are merged in parallel. Only the folded filter is collected and
    broadcast. It uses eight bytes per duplicate digest, capped at `max_bytes`. At two bytes per duplicate digest the
    false positive rate is about 1 in 200. It rises as the filter shrinks, but there are never false negatives.
    """
    plane_words = max(1, digests_df.count() * _WORDS_PER_ROW)
    candidates_df = materialize(
        digests_df.mapInArrow(
            lambda batches: _build_partial_planes(batches, plane_words),
            "shard long, cells binary",
        )
        .groupBy("shard")
        .applyInArrow(_merge_shard_planes, "word long, bits long")
    )
    bitmap = np.zeros(
        max(1, min(candidates_df.count(), max_bytes // _WORD_BYTES)), np.uint64
    )
    grouped_by_slot = candidates_df.groupBy(
        (F.col("word") % len(bitmap)).alias("place")
    )
    slot_bits = grouped_by_slot.agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap[slot_bits["place"].to_numpy()] = slot_bits["bits"].to_numpy().view(np.uint64)
    return DuplicateBloomFilter(
        digests_df.sparkSession.sparkContext.broadcast(bitmap), plane_words
    )


def _word_indices_and_masks(
    digests: pa.Array, plane_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each digest."""
    lanes = to_byte_buffer(digests)[0].view("<u8").reshape(-1, 4)
    bit_positions = np.ascontiguousarray(lanes[:, 1]).view(np.uint8) % 8
    return lanes[:, 0] % np.uint64(plane_words), (np.uint8(1) << bit_positions).view(
        np.uint64
    )


def _build_partial_planes(
    batches: Iterator[pa.RecordBatch], plane_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero words for each batch and shard as (offset in shard, bits set once, bits set twice)."""
    for batch in filter(len, batches):
        word_indices, masks = _word_indices_and_masks(batch.column(0), plane_words)
        order = np.argsort(word_indices)
        word_indices, word_starts = np.unique(word_indices[order], return_index=True)
        bits = np.unpackbits(masks[order].view(np.uint8)).reshape(-1, 64)
        bit_counts = np.add.reduceat(bits, word_starts, dtype=np.int32)
        seen_once, seen_twice = (
            np.packbits(bit_counts >= min_count).view(np.uint64) for min_count in (1, 2)
        )
        cells = np.column_stack(
            [word_indices % _WORDS_PER_SHARD, seen_once, seen_twice]
        )
        shards, shard_starts = np.unique(
            word_indices // _WORDS_PER_SHARD, return_index=True
        )
        payloads = [
            cells[start:end].tobytes()
            for start, end in pairwise([*shard_starts, len(cells)])
        ]
        yield pa.record_batch({"shard": shards.astype(np.int64), "cells": payloads})


def _merge_shard_planes(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge one shard's partial planes and yield the second-plane words in which every byte is non-zero."""
    seen_once, seen_twice = np.zeros((2, _WORDS_PER_SHARD), np.uint64)
    for batch in batches:
        for payload in batch["cells"].to_pylist():
            offsets, partial_once, partial_twice = (
                np.frombuffer(payload, np.uint64).reshape(-1, 3).T
            )
            seen_twice[offsets] |= partial_twice | (seen_once[offsets] & partial_once)
            seen_once[offsets] |= partial_once
    slots = np.flatnonzero(
        seen_twice.view(np.uint8).reshape(-1, _WORD_BYTES).all(axis=1)
    )
    yield pa.record_batch(
        {
            "word": key[0].as_py() * _WORDS_PER_SHARD + slots,
            "bits": seen_twice[slots].view(np.int64),
        }
    )
