"""Salted join of rows to their group summaries, for skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_ROWS_PER_SALT = 128
_MAX_HOT_KEYS = 100_000


def join_skewed_groups(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `groups`, a materialized table with one row per `key` and that key's row count in `members`.

    A key with more than 1/100,000 of all rows is hot: its rows are salted evenly by a hash of `spread_by`, and its
    summary row is replicated for each salt. Only the hot keys are broadcast, and there are at most 100,000 of them.
    """
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT,
        (groups.agg(F.sum("members")).first()[0] or 0) // _MAX_HOT_KEYS,
    )
    n_salts = F.greatest(F.ceil(F.col("members") / rows_per_salt), F.lit(1))
    hot_keys = groups.filter(F.col("members") > rows_per_salt).select(
        key, n_salts.alias("_parts")
    )
    salt = F.pmod(F.xxhash64(spread_by), F.coalesce("_parts", F.lit(1)))
    salted_df = df.join(F.broadcast(hot_keys), key, "left").withColumn("_part", salt)
    replicated_groups = groups.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_groups, [key, "_part"], how).drop(
        "_part", "_parts"
    )
