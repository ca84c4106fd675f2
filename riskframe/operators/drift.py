"""Measure distribution drift between two DataFrames with the population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql_text import literal, quote
from riskframe.operators.columns import split_by_type
from riskframe.operators.quantiles import order_statistics
from riskframe.operators.reshape import (
    explode_columns,
    create_column_names_df,
    unpivot_text,
    union_all,
)
from riskframe.session import run_concurrently

# Lower bound on each bin's proportion, which keeps the logarithm finite.
MIN_BIN_SHARE = 1e-4


def population_stability_index(
    expected: DataFrame, actual: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute `n_bins` and `psi` per `column_name`. `psi` is 0 for equal distributions and null if an input is empty.

    String columns, and numeric columns with at most `bins` distinct values in `expected`, get one bin per value.
    Other numeric columns are binned at the observed quantiles of `expected`. Nulls get their own bin.
    """
    numeric_cols, string_cols = split_by_type(expected, columns)
    stats_by_column, *row_counts = run_concurrently(
        lambda: (
            order_statistics(expected, numeric_cols, bins, few_values=bins)
            if numeric_cols
            else {}
        ),
        expected.count,
        actual.count,
    )

    def build_bin_sql(name: str) -> str:
        stats = stats_by_column.get(name)
        if stats is None or (stats.is_complete and len(stats.values) <= bins):
            return f"double({quote(name)})"
        return " + ".join(
            f"double({quote(name)} > {literal(stats.lower(k))})" for k in range(1, bins)
        )

    union_df = union_all(
        df.withColumn("_side", F.lit(side))
        for side, df in enumerate([expected, actual])
    )
    long_df = unpivot_text(union_df, string_cols, ["_side"])
    if numeric_cols:
        long_df = union_all(
            [
                long_df,
                explode_columns(
                    union_df,
                    numeric_cols,
                    {"bin": list(map(build_bin_sql, numeric_cols))},
                    ["_side"],
                ),
            ]
        )
    expected_share, actual_share = (
        F.greatest(
            F.count_if(F.col("_side") == side) / max(n_rows, 1), F.lit(MIN_BIN_SHARE)
        )
        for side, n_rows in enumerate(row_counts)
    )
    terms_df = long_df.groupBy(long_df.drop("_side").columns).agg(
        ((actual_share - expected_share) * F.log(actual_share / expected_share)).alias(
            "term"
        )
    )
    psi = F.when(F.lit(all(row_counts)), F.sum("term"))
    psi_df = terms_df.groupBy("column_name").agg(
        F.count("*").cast("int").alias("n_bins"), psi.alias("psi")
    )
    return (
        create_column_names_df(expected.sparkSession, columns)
        .join(psi_df, "column_name", "left")
        .fillna(0, ["n_bins"])
    )
