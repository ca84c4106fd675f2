"""Aggregation of child rows by their parent key.

All features of a table are computed in one aggregation. Each is based on sums and counts, so partial aggregation
runs before the shuffle and even a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote
from riskframe.operators.encoding import Indicator
from riskframe.operators.reshape import unpivot_text


def aggregate_by_key(df: DataFrame, key: str, features: Mapping[str, str]) -> DataFrame:
    """Return one row per non-null key, with a column for each named SQL aggregate."""
    aggregates = (
        F.expr(f"{aggregate} AS {quote(name)}") for name, aggregate in features.items()
    )
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggregates)


def mean_features(columns: Iterable[str], prefix: str) -> dict[str, str]:
    """Build named SQL aggregates for the mean of each column, ignoring nulls."""
    return {prefix + name: f"avg({quote(name)})" for name in columns}


def level_share_expr(indicator: Indicator) -> str:
    """Build SQL for the share of rows at a level. Rows where the column is null count towards the denominator."""
    return f"sum(int{indicator.condition}) / count(*)"


def distinct_level_count_expr(indicators: Iterable[Indicator]) -> str:
    """Build SQL that counts how many of the levels occur, reusing the level share sums to avoid a second shuffle."""
    count_exprs = ", ".join(
        ["0L", *(f"sum(int{indicator.condition})" for indicator in indicators)]
    )
    return f"bigint(size(array_remove(array({count_exprs}), 0L)))"


def sum_expr(column: str) -> str:
    """Build SQL for the sum of a column, treating nulls as 0."""
    return f"coalesce(sum({quote(column)}), 0)"


def ratio_of_sums_expr(numerator: str, denominator: str) -> str:
    """Build SQL for the ratio of two column sums, or 0 if the denominator sums to zero."""
    return f"coalesce(try_divide({sum_expr(numerator)}, {sum_expr(denominator)}), 0D)"


def level_shares(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` and its `share` of all the key's rows for each key, column and observed non-null level."""
    counts = (
        unpivot_text(df.filter(F.col(key).isNotNull()), columns, [key])
        .groupBy(key, "column_name", "level")
        .agg(F.count("*").alias("n_rows"))
    )
    share = F.col("n_rows") / F.sum("n_rows").over(
        Window.partitionBy(key, "column_name")
    )
    return counts.withColumn("share", share).filter(F.col("level").isNotNull())


def key_fan_out(df: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Measure the cardinality of the relationship between two key columns, over their distinct non-null pairs.

    Returns one row: `n_pairs`, `max_per_left` and `max_per_right` (the maximum pairs per key), and `one_to_one`.
    """
    pairs = df.select(left_key, right_key).dropna().distinct()
    exploded_keys = pairs.select(
        F.posexplode(F.array(left_key, right_key)).alias("end", "id")
    )
    fan_outs = exploded_keys.groupBy("end", "id").agg(F.count("*").alias("n"))
    return fan_outs.selectExpr(
        "coalesce(sum(n) FILTER (WHERE end = 0), 0) AS n_pairs",
        "coalesce(max(n) FILTER (WHERE end = 0), 0) AS max_per_left",
        "coalesce(max(n) FILTER (WHERE end = 1), 0) AS max_per_right",
        "max(n) <=> 1 AS one_to_one",
    )


def level_event_stats(
    df: DataFrame, columns: Sequence[str], label: str, amount_col: str
) -> DataFrame:
    """Compute event statistics per text column and non-null level.

    Returns the row, event and non-event counts, the event rate, and the min, max and mean of `amount_col`.
    """
    return (
        unpivot_text(df, columns, [label, amount_col])
        .filter(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(label).alias("events"),
            (F.count("*") - F.sum(label)).alias("nonevents"),
            F.avg(label).alias("event_rate"),
            F.min(amount_col).alias("min_amount"),
            F.max(amount_col).alias("max_amount"),
            F.avg(amount_col).alias("mean_amount"),
        )
    )
