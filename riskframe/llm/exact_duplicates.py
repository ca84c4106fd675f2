"""Two-pass exact deduplication using a Bloom filter.

The first pass finds candidate duplicate digests. The second shuffles and compares only the rows with those digests;
all other rows are known to be unique and skip the shuffle.

Texts are duplicates if they are identical after lowercasing A-Z. The full text is compared, and null is treated as
empty. The duplicate with the largest id is kept, with null ids sorting lowest. Rows with the same id and text count as
one document. Empty input produces an empty result.
"""

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import map_blocks, text_or_empty
from riskframe.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from riskframe.llm.skew import join_skewed_groups
from riskframe.operators.ranking import top_k
from riskframe.sources.storage import materialize


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text after lowercasing A-Z."""
    return map_blocks(_hash_texts, text_or_empty(text), "binary")


def _hash_texts(texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [hashlib.sha256(value.lower()).digest() for value in encoded], pa.binary()
    )


def exact_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return `key`, `keep_id`, `group_size`, `kept` and `digest` for each document. Reads only `key` and `text`."""
    hashed_df = materialize(
        docs.select(docs[key].alias("id"), text_digest(text).alias("digest"))
    )
    is_candidate = build_duplicate_filter(
        hashed_df.select("digest"), max_filter_bytes
    ).may_repeat

    unique_df = hashed_df.filter(~is_candidate("digest")).withColumns(
        {"keep_id": F.col("id"), "members": F.lit(1).cast("long")}
    )
    candidates_df = materialize(hashed_df.filter(is_candidate("digest")).distinct())
    groups_df = materialize(
        candidates_df.groupBy("digest").agg(
            F.max("id").alias("keep_id"), F.count("*").alias("members")
        )
    )
    return unique_df.unionByName(
        join_skewed_groups(candidates_df, groups_df, "digest", spread_by="id")
    ).select(
        F.col("id").alias(key),
        "keep_id",
        F.col("members").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Deduplicate to one row per text, preserving all input columns regardless of their names.

    Each task deduplicates locally before the shuffle, so even a large duplicate group shuffles only one row per task.
    """
    duplicate_filter = build_duplicate_filter(
        materialize(docs.select(text_digest(text).alias("digest"))), max_filter_bytes
    )

    def get_candidate_digests(texts: pa.Array) -> pa.Array:
        digests = _hash_texts(texts)
        return pc.if_else(duplicate_filter.probe(digests), digests, None)

    candidate_digest = map_blocks(get_candidate_digests, text_or_empty(text), "binary")
    rows_df = docs.select(F.struct("*").alias("row"), candidate_digest.alias("digest"))
    order_by = [F.col("row")[key].desc(), F.col("row")[text].desc()]
    deduplicated_df = top_k(
        rows_df.filter("digest IS NOT NULL"), ["digest"], order_by, 1
    )
    return (
        rows_df.filter("digest IS NULL")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )
