"""Right-closed binning on explicit edges or exact or approximate quantiles. The first bin includes its lower edge."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.scalar import first_match
from riskframe.operators.profiling import SKETCH_ACCURACY
from riskframe.operators.quantiles import compute_quantile_boundaries, quantile
from riskframe.operators.reshape import create_column_names_df, unpivot_numeric
from riskframe.sources.storage import materialize


def with_edge_bins(df: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Add a 1-based `bin`, `lower_edge` and `upper_edge`. All three are null for null or out-of-range values."""
    if len(edges) < 2 or any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"Edges must rise strictly: {edges}")
    value = F.col(column)
    edge_array = F.lit([float(edge) for edge in edges])
    bin_number = first_match(
        (value.between(low, high), n)
        for n, (low, high) in enumerate(pairwise(edges), 1)
    )
    bounds = {
        "lower_edge": F.get(edge_array, F.col("bin") - 1),
        "upper_edge": F.get(edge_array, "bin"),
    }
    return df.withColumn("bin", bin_number).withColumns(bounds)


def landmark_bin_sql(bins: int | str) -> str:
    """Build the SQL expression that assigns a quantile boundary value to one of `bins` equal-frequency bins.

    Edges below the value are counted from ranks alone, so rounding in an interpolated edge cannot change a row's bin.
    """
    return f"int(greatest(1, (rows_before * {bins} + n_values - 2) div greatest(n_values - 1, 1)))"


def bin_aggregates() -> list[Column]:
    """Return aggregate expressions over a bin's quantile boundaries, which always include its min and max values."""
    agg_exprs = (
        "min(value) AS min_value",
        "max(value) AS max_value",
        "max(rows_before + n_rows) - min(rows_before) AS n_rows",
        "max(events_before + events) - min(events_before) AS events",
    )
    return [F.expr(expr) for expr in agg_exprs]


def with_distinct_count(boundaries_df: DataFrame) -> DataFrame:
    """Add `has_nulls` and `n_distinct`. `n_distinct` is null unless a column's boundaries include all its values."""
    window_sql = "OVER (PARTITION BY column_name)"
    is_complete = (
        f"sum(IF(isnull(value), 0, n_rows)) {window_sql} = max(n_values) {window_sql}"
    )
    return boundaries_df.selectExpr(
        "*",
        f"IF({is_complete}, count(value) {window_sql}, NULL) AS n_distinct",
        f"max(isnull(value)) {window_sql} AS has_nulls",
    )


def equal_frequency_bins(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute exact quantile edges and `n_rows` per column and 1-based `bin`.

    A column with duplicate edges or no non-null values is not binned: it gets one row, bin 0, counting all its values.
    """
    boundaries_df = compute_quantile_boundaries(df, columns, [bins]).dropna()
    cum_count_template = (
        "coalesce(max(IF({own_bin} <= {last}, rows_before + n_rows, NULL)), 0)"
    )
    cum_count, prev_cum_count = (
        cum_count_template.format(own_bin=landmark_bin_sql(bins), last=last)
        for last in ("bin", "bin - 1")
    )
    bins_df = (
        create_column_names_df(df.sparkSession, columns)
        .join(boundaries_df, "column_name", "left")
        .selectExpr("*", f"explode(sequence(1, {bins})) AS bin")
        .groupBy("column_name", "bin")
        .agg(
            quantile("(bin - 1)", bins).alias("lower_edge"),
            quantile("bin", bins).alias("upper_edge"),
            F.expr(f"{cum_count} - {prev_cum_count} AS n_rows"),
            F.expr("coalesce(max(n_values), 0) AS n_values"),
        )
    )
    has_valid_edges = F.min(F.expr("(lower_edge < upper_edge) IS TRUE")).over(
        Window.partitionBy("column_name")
    )
    return (
        bins_df.withColumn("usable", has_valid_edges)
        .filter("usable OR bin = 1")
        .selectExpr(
            "column_name",
            "IF(usable, bin, 0) AS bin",
            "IF(usable, lower_edge, NULL) AS lower_edge",
            "IF(usable, upper_edge, NULL) AS upper_edge",
            "IF(usable, n_rows, n_values) AS n_rows",
        )
    )


def sketched_bins(
    df: DataFrame, columns: Sequence[str], label: str, bins: int = 10
) -> DataFrame:
    """Compute an approximate quantile `upper_edge` and exact `n_rows` and `events` per column and `bin`.

    Requires two scans regardless of data size. Duplicate edges produce empty bins.
    """
    long_df = unpivot_numeric(df, columns, [label]).filter(F.col("value").isNotNull())
    inner_edges = F.percentile_approx(
        "value", [k / bins for k in range(1, bins)], SKETCH_ACCURACY
    )
    # Sketch merge order is nondeterministic, so materialize the edges (one row per column) before using them twice.
    edges_df = materialize(
        long_df.groupBy("column_name").agg(
            F.count("*").alias("n_values"),
            F.array_append(inner_edges, F.max("value")).alias("edges"),
        )
    )
    bin_number = " + ".join(
        ["1", *(f"int(value > edges[{k}])" for k in range(bins - 1))]
    )
    counts_df = (
        long_df.join(F.broadcast(edges_df), "column_name")
        .groupBy("column_name", F.expr(f"{bin_number} AS bin"))
        .agg(F.count("*").alias("n_rows"), F.sum(label).alias("events"))
    )
    return (
        edges_df.selectExpr(
            "column_name", "n_values", "posexplode(edges) AS (position, upper_edge)"
        )
        .selectExpr("column_name", "position + 1 AS bin", "n_values", "upper_edge")
        .join(counts_df, ["column_name", "bin"], "left")
        .fillna(0, ["n_rows", "events"])
    )
