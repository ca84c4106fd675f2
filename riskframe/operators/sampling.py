"""Exact-size random samples and splits that are independent of row order and file layout."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.draws import shuffle_key
from riskframe.functions.sql_text import sql_array
from riskframe.operators.matrices import to_matrix

_BUCKET_BITS = 16


def sample_rows(df: DataFrame, key: str, n: int, seed: int | str) -> DataFrame:
    """Sample exactly `n` rows (all rows if there are fewer) without replacement, numbered from 1 in `draw`."""
    sort_key = shuffle_key(f"sample-{seed}", key)
    return (
        df.orderBy(sort_key)
        .limit(n)
        .withColumn("draw", F.row_number().over(Window.orderBy(sort_key)))
    )


def sample_matrix(
    df: DataFrame, key: str, vector_col: Column | str, n: int, seed: int | str
) -> np.ndarray:
    """Collect an array column from up to `n` random rows into a matrix, for methods that need a fixed-size sample."""
    sample = (
        df.orderBy(shuffle_key(f"sample-{seed}", key))
        .limit(n)
        .select(vector_col)
        .toArrow()
    )
    return to_matrix(sample.column(0).combine_chunks())


def downsample(df: DataFrame, key: str, n: int, seed: int | str) -> DataFrame:
    """Filter to `n` random rows (all rows if there are fewer). Unlike `sample_rows`, this preserves partitioning."""
    row_count = df.count()
    return (
        df
        if row_count <= n
        else df.filter(
            _random_split_index(
                df, key, f"bound-{seed}", F.lit(0), [Fraction(n, row_count)]
            )
            == 0
        )
    )


def with_holdout(
    df: DataFrame, key: str, fraction: Fraction = Fraction(1, 5), seed: int = 42
) -> DataFrame:
    """Add a `holdout` flag that is true for exactly `fraction` of the rows, rounded up."""
    return df.withColumn("holdout", holdout_condition(df, key, fraction, seed))


def holdout_condition(
    df: DataFrame, key: str, fraction: Fraction = Fraction(1, 5), seed: int = 42
) -> Column:
    """Return the predicate used by `with_holdout`. It references only `key`, so it works on any superset of `df`."""
    return _random_split_index(df, key, f"holdout-{seed}", F.lit(0), [fraction]) == 0


def with_folds(
    df: DataFrame, key: str, label_col: str, folds: int, seed: int = 42
) -> DataFrame:
    """Add `fold` (1 to `folds`), stratified by the 0/1 `label_col`. Fold sizes differ by at most one per class."""
    cuts = [Fraction(fold, folds) for fold in range(1, folds)]
    return df.withColumn(
        "fold",
        1
        + _random_split_index(
            df, key, f"folds-{seed}", F.col(label_col).eqNullSafe(1), cuts
        ),
    )


def _random_split_index(
    df: DataFrame, key: str, seed: str, stratum: Column, cuts: Sequence[Fraction]
) -> Column:
    """Return a zero-based index that randomly splits each of up to two strata at the cumulative fractions in `cuts`.

    Rows are bucketed and counted by the leading bits of their key hash, and only buckets with a split boundary are
    sorted. Each row's hash is then compared with the boundary hashes, which avoids shuffling or joining the full table.
    """
    key_hash = shuffle_key(seed, key)
    bucket = F.shiftright(key_hash, 64 - _BUCKET_BITS)
    hashed_df = df.select(
        stratum.alias("stratum"), key_hash.alias("draw"), bucket.alias("bucket")
    )
    window_prefix = "OVER (PARTITION BY stratum ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND"
    boundary_ranks = sql_array(
        f"(size * {cut.numerator} - 1) div {cut.denominator} + 1" for cut in cuts if cut
    )
    boundary_buckets = (
        hashed_df.groupBy("stratum", "bucket")
        .agg(F.count("*").alias("n"))
        .selectExpr(
            "*",
            f"sum(n) {window_prefix} CURRENT ROW) - n AS rows_before",
            f"sum(n) {window_prefix} UNBOUNDED FOLLOWING) AS size",
        )
        .selectExpr("*", f"posexplode({boundary_ranks}) AS (cut, last_place)")
        .filter("last_place - rows_before BETWEEN 1 AND n")
    )
    rank = F.col("rows_before") + F.row_number().over(
        Window.partitionBy("stratum", "cut").orderBy("draw")
    )
    # Safe to broadcast and collect: there is one bucket, and one resulting row, per stratum and cut.
    candidates = hashed_df.join(
        F.broadcast(boundary_buckets), ["stratum", "bucket"]
    ).withColumn("place", rank)
    boundaries = (
        candidates.filter("place = last_place").select("stratum", "draw").collect()
    )
    return sum(
        (
            ((stratum == row.stratum) & (key_hash > row.draw)).cast("int")
            for row in boundaries
        ),
        F.lit(0),
    )
