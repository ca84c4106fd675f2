"""Weight of evidence (WOE) and information value (IV) of multiple variables against a 0/1 label.

A bin's WOE is ln(share of all events / share of all non-events), so positive values indicate higher risk.
No smoothing is applied: a bin containing only one class has a WOE of 0. Nulls are always assigned to bin 0.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.binning import (
    bin_aggregates,
    landmark_bin_sql,
    with_distinct_count,
)
from riskframe.operators.columns import split_by_type
from riskframe.operators.profiling import ClassCounts, class_counts
from riskframe.operators.quantiles import compute_quantile_boundaries
from riskframe.operators.ranking import with_running_totals
from riskframe.operators.reshape import create_metadata_df, unpivot_text, union_all
from riskframe.session import run_concurrently
from riskframe.sources.storage import materialize

MAX_BINS = 20

# By scorecard convention, a variable with an IV below this threshold is not predictive.
MIN_INFORMATION_VALUE = 0.02

_BIN_SCHEMA = (
    "column_name string, method string, bin int, level string, min_value double, max_value double, "
    "n_rows long, events long"
)


def level_counts(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute `n_rows` and `events` per string column and level, including null."""
    unpivoted = unpivot_text(df, columns, [label])
    return unpivoted.groupBy("column_name", "level").agg(
        F.count("*").alias("n_rows"), F.sum(label).alias("events")
    )


def with_level_indices(levels: DataFrame, output_column: str) -> DataFrame:
    """Index each column's levels from 1 in code-point order. The null level gets index 0."""
    flagged = levels.withColumn("_named", F.col("level").isNotNull().cast("int"))
    indexed = with_running_totals(flagged, ["column_name"], ["level"], ["_named"])
    return indexed.select(
        *levels.columns, F.col("_named_through").cast("int").alias(output_column)
    )


def level_bins(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Create one bin per level of each string column."""
    return with_level_indices(level_counts(df, columns, label), "bin").withColumn(
        "method", F.lit("categorical")
    )


def monotonic_bins(
    df: DataFrame, columns: Sequence[str], label: str, max_bins: int = MAX_BINS
) -> DataFrame:
    """Find each numeric column's finest equal-frequency binning with a strictly monotonic event rate.

    `method` is 'monotonic' if a bin count from 2 to `max_bins` gives monotonic rates with distinct edges and no
    empty bins. Otherwise it is 'fallback', a median split. A column with at most two distinct values, including
    null, is 'categorical'. All candidate bin counts share one small set of quantile boundaries, so additional
    candidates need no extra scans.
    """
    boundaries = with_distinct_count(
        compute_quantile_boundaries(df, columns, range(2, max_bins + 1), label)
    )
    candidates = boundaries.selectExpr(
        "*",
        "(n_distinct + int(has_nulls) <= 2) IS TRUE AS two_valued",
        f"explode(sequence(2, {max_bins})) AS parts",
    )
    bin_id = f"CASE WHEN isnull(value) THEN 0 WHEN two_valued THEN 1 + int(rows_before > 0) ELSE {landmark_bin_sql('parts')} END"
    # Duplicate edges normally produce an empty bin, but the first bin contains the minimum even if its edges are equal.
    first_edges_equal = "max(isnotnull(value) AND rows_before = 0 AND (n_rows - 1) * parts >= n_values - 1)"
    bins = candidates.groupBy(
        "column_name", "two_valued", "parts", F.expr(f"{bin_id} AS bin")
    ).agg(*bin_aggregates(), F.expr(f"{first_edges_equal} AS edges_meet"))
    by_candidate = "PARTITION BY column_name, parts"
    by_column = "PARTITION BY column_name"
    rate = "IF(bin > 0, events / n_rows, NULL)"
    is_monotonic = f"abs(sum(direction) OVER ({by_candidate})) = parts - 1 AND NOT max(edges_meet) OVER ({by_candidate})"
    method = "CASE WHEN two_valued THEN 'categorical' WHEN isnull(finest) THEN 'fallback' ELSE 'monotonic' END"
    return (
        bins.selectExpr(
            "*",
            f"signum({rate} - lag({rate}) OVER ({by_candidate} ORDER BY bin)) AS direction",
        )
        .selectExpr("*", f"{is_monotonic} AS monotonic")
        .selectExpr(
            "*", f"max(IF(monotonic, parts, NULL)) OVER ({by_column}) AS finest"
        )
        .filter("parts = coalesce(finest, 2)")
        .selectExpr(
            "column_name",
            f"{method} AS method",
            "bin",
            "min_value",
            "max_value",
            "n_rows",
            "events",
        )
    )


def woe_table(
    df: DataFrame, columns: Sequence[str], label: str, max_bins: int = MAX_BINS
) -> DataFrame:
    """Return each variable's bins with their counts, rates, `woe` and `bin_iv`, plus the variable's total `iv`.

    Bins of string variables have a `level`; numeric bins have the observed `min_value` and `max_value`.
    """
    numeric_columns, string_columns = split_by_type(df, columns)
    binning_jobs = []
    if numeric_columns:
        binning_jobs.append(
            partial(monotonic_bins, df, numeric_columns, label, max_bins)
        )
    if string_columns:
        binning_jobs.append(partial(level_bins, df, string_columns, label))
    classes, *bin_dfs = run_concurrently(
        partial(class_counts, df, label), *binning_jobs
    )
    bins = materialize(
        _with_woe(
            union_all([create_metadata_df(df.sparkSession, [], _BIN_SCHEMA), *bin_dfs]),
            classes,
        )
    )
    iv_by_variable = bins.groupBy("var_name").agg(F.sum("bin_iv").alias("iv"))
    return bins.join(F.broadcast(iv_by_variable), "var_name")


def _with_woe(bins: DataFrame, classes: ClassCounts) -> DataFrame:
    return (
        bins.withColumnRenamed("column_name", "var_name")
        .selectExpr(
            "*",
            "n_rows - events AS nonevents",
            "events / n_rows AS event_rate",
            "(n_rows - events) / n_rows AS non_event_rate",
            f"events / {max(classes.events, 1)} AS dist_event",
            f"(n_rows - events) / {max(classes.nonevents, 1)} AS dist_non_event",
        )
        .selectExpr(
            "*",
            "IF(events > 0 AND nonevents > 0, ln(dist_event / dist_non_event), 0D) AS woe",
        )
        .selectExpr("*", "abs((dist_event - dist_non_event) * woe) AS bin_iv")
    )


def information_values(
    woe_df: DataFrame, threshold: float = MIN_INFORMATION_VALUE
) -> DataFrame:
    """Summarise a WOE table as one row per variable, with `method`, `n_bins`, `iv` and a `selected` flag."""
    iv_by_variable = woe_df.groupBy("var_name", "method", "iv").agg(
        F.count("*").cast("int").alias("n_bins")
    )
    return iv_by_variable.select(
        "var_name",
        "method",
        "n_bins",
        "iv",
        (F.col("iv") > threshold).alias("selected"),
    )


def selected_variables(iv_df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the variable names selected by `information_values`, in the order of `columns`."""
    selected = {
        row.var_name for row in iv_df.filter("selected").select("var_name").collect()
    }
    return [name for name in columns if name in selected]
