"""Statistics for histograms, box plots and density curves, computed over the full dataset."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.joins import broadcast_if_small
from riskframe.operators.quantiles import (
    is_near_quantile_boundary,
    quantile,
    rank_distinct_values,
)
from riskframe.operators.reshape import unpivot_numeric


def equal_width_bins(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the edges and `n_rows` per column and 1-based `bin`, including empty bins.

    Bins are left-closed, and the last also includes its upper edge. A constant column's range is padded by +/-0.5.
    """
    long_df = unpivot_numeric(df, columns).dropna()
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges_df = long_df.groupBy("column_name").agg(
        F.expr(f"min(value) - {padding} AS low"),
        F.expr(f"max(value) + {padding} AS high"),
    )
    bin_number = f"int(least({bins}, 1 + floor(try_divide({bins} * (value - low), high - low)))) AS bin"
    # The ranges have one row per column, so they are safe to broadcast.
    counts_df = (
        long_df.join(F.broadcast(ranges_df), "column_name")
        .groupBy("column_name", F.expr(bin_number))
        .count()
    )
    return (
        ranges_df.selectExpr("*", f"explode(sequence(1, {bins})) AS bin")
        .join(counts_df, ["column_name", "bin"], "left")
        .selectExpr(
            "column_name",
            "bin",
            f"low + (bin - 1) * (high - low) / {bins} AS lower_edge",
            f"low + bin * (high - low) / {bins} AS upper_edge",
            "coalesce(count, 0) AS n_rows",
        )
    )


def box_stats(
    df: DataFrame, group_cols: Sequence[str], column: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute `n_rows`, exact quartiles, whiskers and `n_outliers` per group, excluding null group keys and values.

    Whiskers are the most extreme values within `iqr_multiplier` * IQR of the box; values beyond them are outliers.
    """
    ranked_df = rank_distinct_values(
        df.dropna(subset=list(group_cols)), group_cols, column
    )
    quartiles_df = (
        ranked_df.filter(is_near_quantile_boundary([4]))
        .groupBy(*group_cols)
        .agg(
            quantile(1, 4).alias("q1"),
            quantile(2, 4).alias("median"),
            quantile(3, 4).alias("q3"),
        )
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_inlier = value.between(
        q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
    )
    # Pre-aggregate by the inlier flag so that Spark can still split skewed join partitions.
    partial_stats_df = (
        ranked_df.select(*group_cols, "value", "n_rows")
        .join(broadcast_if_small(quartiles_df), list(group_cols))
        .groupBy(
            F.struct(*quartiles_df.columns).alias("box"), is_inlier.alias("inside")
        )
        .agg(
            F.sum("n_rows").alias("n"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    agg_exprs = (
        "sum(n) AS n_rows",
        "min(low) FILTER (WHERE inside) AS whisker_low",
        "max(high) FILTER (WHERE inside) AS whisker_high",
        "sum(IF(inside, 0, n)) AS n_outliers",
    )
    return (
        partial_stats_df.groupBy("box")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr("box.*", "* EXCEPT (box)")
    )


def kernel_densities(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str], grid: range
) -> DataFrame:
    """Estimate the Gaussian kernel `density` per column and group at each grid point `x`, with Scott's `bandwidth`.

    Rows with a null group key or value are excluded, as are groups with fewer than two distinct values.
    """
    keys = ["column_name", *group_cols]
    long_df = unpivot_numeric(df, columns, group_cols).dropna()
    bandwidth = F.stddev_samp("value") * F.pow(F.count("*"), -0.2)
    bandwidths_df = (
        long_df.groupBy(keys)
        .agg(
            bandwidth.alias("bandwidth"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
        .filter("varies")
    )
    distance = (F.col("x") - F.col("value")) / F.col("bandwidth")
    kernel = F.exp(-0.5 * distance * distance) / (
        F.col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return (
        long_df.groupBy(*keys, "value")
        .count()
        .join(broadcast_if_small(bandwidths_df), keys)
        .withColumn(
            "x", F.expr(f"explode(sequence({grid[0]}, {grid[-1]}, {grid.step}))")
        )
        .groupBy(*keys, "x")
        .agg(
            F.max("bandwidth").alias("bandwidth"),
            (F.sum(kernel * F.col("count")) / F.sum("count")).alias("density"),
        )
    )
