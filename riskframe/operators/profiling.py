"""Per-column statistics: nulls, distinct values, frequencies and numeric summaries."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.sql_text import sql_array, quote
from riskframe.operators.columns import is_numeric_type, numeric_columns
from riskframe.operators.quantiles import compute_quantile_boundaries, quantile
from riskframe.operators.ranking import top_k
from riskframe.operators.reshape import (
    aggregate_columns,
    explode_columns,
    map_and_union_tables,
    unpivot_mixed,
    create_column_names_df,
    unpivot_numeric,
    union_all,
)
from riskframe.session import map_concurrently

# Rank error 1/10,000 for quantile sketches; 2**14 registers, about 0.8% standard error, for distinct counts.
SKETCH_ACCURACY = 10_000
_HLL_BITS = 14

_PROFILE_KEYS = ["table_name", "column_name"]


class Moments(NamedTuple):
    """Summary statistics of a column's non-null values.

    `std` is the population standard deviation, and is exactly 0 for a constant column.
    """

    n_values: int
    n_nulls: int
    mean: float | None
    std: float | None
    largest_magnitude: float | None


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column in a single scan."""
    aggregates = (
        "count(value)",
        "count(*) - count(value)",
        "IF(min(value) = max(value), min(value), avg(value))",
        "IF(min(value) = max(value), 0D, stddev_pop(value))",
        "greatest(-min(value), max(value))",
    )
    rows = (
        unpivot_numeric(df, columns)
        .groupBy("column_name")
        .agg(*map(F.expr, aggregates))
        .collect()
    )
    moments = {name: Moments(*values) for name, *values in rows}
    return {
        name: moments.get(name, Moments(0, 0, None, None, None)) for name in columns
    }


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per column with the table's `n_rows` and the column's `n_nulls`."""
    columns = df.columns if columns is None else columns
    counts_expr = sql_array(f"count({quote(name)})" for name in columns)
    counts = df.selectExpr("count(*) AS n_rows", f"{counts_expr} AS filled")
    null_count_exprs = [f"n_rows - filled[{index}]" for index in range(len(columns))]
    return explode_columns(counts, columns, {"n_nulls": null_count_exprs}, ["n_rows"])


def null_summary(df: DataFrame) -> DataFrame:
    """Return one row with the table's shape and its null counts.

    The counts cover null cells, columns with any nulls, all-null columns and all-null rows.
    """
    quoted_names = [quote(name) for name in df.columns]
    counts = df.selectExpr(
        "count(*) AS n_rows",
        f"{sql_array(f'count({name})' for name in quoted_names)} AS filled",
        f"count_if(array_min({sql_array(f'isnull({name})' for name in quoted_names)})) AS all_null_rows",
    )
    return counts.selectExpr(
        "n_rows",
        "size(filled) AS n_columns",
        "aggregate(filled, 0L, (nulls, n) -> nulls + n_rows - n) AS null_cells",
        "size(filter(filled, n -> n < n_rows)) AS columns_with_nulls",
        "size(filter(filled, n -> n = 0)) AS all_null_columns",
        "all_null_rows",
    )


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts for every column, plus mean, standard deviation and exact quartiles for numeric ones."""

    def build_numeric_exprs(name: str, data_type: str) -> dict[str, str] | None:
        # Casting a bigint to double loses up to 11 low bits. Keep them so the distinct count stays exact.
        low_bits = f"int({name} & 2047)" if data_type == "bigint" else "0"
        return (
            {"value": f"double({name})", "low_bits": low_bits}
            if is_numeric_type(data_type)
            else None
        )

    def build_non_numeric_exprs(name: str, data_type: str) -> dict[str, str] | None:
        return None if is_numeric_type(data_type) else {"value": f"string({name})"}

    count_aggs = ("count(*) AS n_rows", "count(*) - count(value) AS n_nulls")
    numeric_aggs = (
        "count(DISTINCT value, low_bits) AS n_distinct",
        "avg(value) AS mean",
        "stddev_samp(value) AS std",
    )
    numeric_stats = aggregate_columns(
        tables, build_numeric_exprs, [*count_aggs, *numeric_aggs]
    )
    non_numeric_stats = aggregate_columns(
        tables,
        build_non_numeric_exprs,
        [*count_aggs, "count(DISTINCT value) AS n_distinct"],
    )
    if numeric_tables := {
        name: table for name, table in tables.items() if numeric_columns(table)
    }:
        numeric_stats = numeric_stats.join(
            _compute_exact_quartiles(numeric_tables), _PROFILE_KEYS, "left"
        )
    return union_all([numeric_stats, non_numeric_stats]).fillna(
        0, ["n_rows", "n_nulls", "n_distinct"]
    )


def _compute_exact_quartiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    boundary_dfs = map_concurrently(
        lambda table: compute_quantile_boundaries(table, numeric_columns(table), [4]),
        tables.values(),
    )
    boundaries = map_and_union_tables(dict(zip(tables, boundary_dfs)), lambda df: df)
    names = ("min_value", "q1", "median", "q3", "max_value")
    return boundaries.groupBy(_PROFILE_KEYS).agg(
        *(quantile(k, 4).alias(name) for k, name in enumerate(names))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` per column and distinct value, including null. Values are in `number_value` or `text_value`."""
    unpivoted = unpivot_mixed(df, columns)
    return unpivoted.groupBy(unpivoted.columns).agg(F.count("*").alias("n_rows"))


def profile_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's `n_distinct`, `has_nulls`, `mean`, mode and `mode_count`.

    The mode is in `number_mode` or `text_mode`; ties are broken by the smallest value.
    """
    counts = value_counts(df, columns).withColumn(
        "filled", F.expr("isnotnull(number_value) OR isnotnull(text_value)")
    )
    aggregates = (
        "count_if(filled) AS n_distinct",
        "bool_or(NOT filled) AS has_nulls",
        "sum(number_value * n_rows) / sum(n_rows) FILTER (WHERE filled) AS mean",
        "min(struct(-n_rows AS rarity, number_value, text_value)) FILTER (WHERE filled) AS top",
    )
    profile = counts.groupBy("column_name").agg(*map(F.expr, aggregates))
    return (
        create_column_names_df(df.sparkSession, columns)
        .join(profile, "column_name", "left")
        .selectExpr(
            "column_name",
            "coalesce(n_distinct, 0) AS n_distinct",
            "has_nulls IS TRUE AS has_nulls",
            "mean",
            "top.number_value AS number_mode",
            "top.text_value AS text_mode",
            "coalesce(-top.rarity, 0) AS mode_count",
        )
    )


def frequent_values(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return the `k` most frequent non-null values of each numeric column, with their `share` of all rows."""
    counts = (
        unpivot_numeric(df, columns)
        .dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    top_values = top_k(counts, ["column_name"], [F.desc("n_rows"), "value"], k)
    return top_values.withColumn(
        "share", F.col("n_rows") / df.select(F.count("*")).scalar()
    )


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Return each class's `n_rows`, `share` and `balanced_weight`, plus the largest-to-smallest class size ratio."""
    # The unpartitioned window is safe because it only processes one row per class.
    n_rows = F.col("n_rows")
    global_window = Window.partitionBy()
    total = F.sum(n_rows).over(global_window)
    return (
        df.groupBy(label)
        .agg(F.count("*").alias("n_rows"))
        .select(
            label,
            n_rows,
            (n_rows / total).alias("share"),
            (total / (F.count("*").over(global_window) * n_rows)).alias(
                "balanced_weight"
            ),
            (
                F.max(n_rows).over(global_window) / F.min(n_rows).over(global_window)
            ).alias("majority_ratio"),
        )
    )


class ClassCounts(NamedTuple):
    """Row counts for labels 0 and 1, indexable by label."""

    nonevents: int
    events: int

    @property
    def total(self) -> int:
        return self.nonevents + self.events

    @property
    def majority_ratio(self) -> float:
        """The ratio of majority to minority class size, or 1 if either class is empty."""
        return max(self) / min(self) if min(self) else 1.0


def class_counts(df: DataFrame, label: str) -> ClassCounts:
    """Count the rows in each class of a 0/1 label."""
    return ClassCounts(
        *df.selectExpr(
            f"count_if({quote(label)} = 0)", f"count_if({quote(label)} = 1)"
        ).first()
    )


def sketch_quartiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of every column of numeric tables in a single scan."""
    aggregates = (
        "count(value) AS n_values",
        "min(value) AS min_value",
        f"percentile_approx(value, array(0.25D, 0.5D, 0.75D), {SKETCH_ACCURACY}) AS quartiles",
        "max(value) AS max_value",
    )
    sketches = aggregate_columns(
        tables, lambda name, _: {"value": f"double({name})"}, aggregates
    )
    quartiles = ("quartiles[0] AS q1", "quartiles[1] AS median", "quartiles[2] AS q3")
    return sketches.fillna(0, ["n_values"]).selectExpr(
        *_PROFILE_KEYS, "n_values", "min_value", *quartiles, "max_value"
    )


def sketch_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact `n_values` and a HyperLogLog estimate of `n_distinct` for every column in a single scan."""
    sketches = aggregate_columns(
        tables,
        lambda name, _: {"digest": f"IF(isnull({name}), NULL, xxhash64({name}))"},
        (
            "count(digest) AS n_values",
            f"hll_sketch_estimate(hll_sketch_agg(digest, {_HLL_BITS})) AS n_distinct",
        ),
    )
    return sketches.drop("column_no", "data_type").fillna(0)
