"""Join helpers for entities, feature rollups and lookup requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote
from riskframe.operators.columns import columns_except
from riskframe.sources.storage import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_SMALLEST_ROW_BYTES = 16
_FEWEST_SALTS = 256


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its measured size is within the broadcast limit.

    Spark cannot estimate an aggregate's size in advance, so it would otherwise shuffle the large side first.
    """
    materialized = materialize(df)
    return F.broadcast(materialized) if _is_small(materialized) else materialized


def _is_small(df: DataFrame) -> bool:
    if df.count() * _SMALLEST_ROW_BYTES > MAX_BROADCAST_BYTES:
        return False
    return (
        df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a DataFrame that contains large arrays or derives from one that does.

    Spark's size estimate assumes one element per array and is based on compressed file sizes, even after a
    checkpoint. It could treat hundreds of megabytes of vectors as a small table and collect them to the driver.
    """
    return df.hint("merge")


def join_features(
    entities: DataFrame, rollups: Sequence[DataFrame], key: str
) -> DataFrame:
    """Left-join tables with one row per key, and fill nulls with 0 in the joined columns only.

    Every join copies rows field by field, so each table's columns are packed into a single struct first.
    """
    joined = entities.selectExpr(quote(key), "struct(*) AS _own")
    feature_exprs = []
    for index, rollup in enumerate(rollups):
        packed = rollup.selectExpr(
            quote(key), f"struct(* EXCEPT ({quote(key)})) AS _{index}"
        )
        joined = joined.join(packed, key, "left")
        feature_exprs += (
            f"coalesce(_{index}.{name}, 0) AS {name}"
            for name in map(quote, columns_except(rollup, [key]))
        )
    return joined.selectExpr("_own.*", *feature_exprs)


def salted_lookup_join(
    requests: DataFrame,
    answers: DataFrame,
    on: Sequence[str],
    request_id: str,
    how: str = "left",
) -> DataFrame:
    """Join `requests` to the `answers` lookup table, salting the join key to handle skew.

    Requests are assigned to salt buckets by a hash of their id, and lookup rows are replicated only to the buckets
    used by their key. This spreads hot keys across tasks without requiring either side to be small.
    """
    n_salts = max(_FEWEST_SALTS, requests.sparkSession.sparkContext.defaultParallelism)
    salted = requests.withColumn(
        "_salt", F.pmod(F.xxhash64(request_id), F.lit(n_salts))
    )
    replicated_lookup = salted.select(*on, "_salt").distinct().join(answers, list(on))
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def join_group_summary(
    rows: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Join rows to their group summary, using a broadcast join if the summary is small and a salted join otherwise."""
    materialized = materialize(summary)
    if _is_small(materialized):
        return rows.join(F.broadcast(materialized), list(on), how)
    return salted_lookup_join(rows, materialized, on, row_id, how)


def keep_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is in `ids`. The ids are deduplicated before the shuffle to avoid skew from hot keys."""
    return df.join(ids.select(key).distinct(), key, "left_semi")


def exclude_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is not in `ids`."""
    return df.join(ids.select(key).distinct(), key, "left_anti")
