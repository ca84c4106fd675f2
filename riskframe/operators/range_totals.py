"""Per-group cumulative sums at given upper bounds, computed without a range join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ranking import with_running_totals


def cumulative_sums_at_bounds(
    facts: DataFrame,
    queries: DataFrame,
    group_cols: Sequence[str],
    bound_col: str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """For each distinct group and bound in `queries`, sum `measures` over the group's `facts` at or below the bound.

    A range join would produce a row per matching query-fact pair. Instead, both inputs are unioned and aggregated to
    one row per group and bound, and the result is a running total. Rows with a null group or bound are dropped.
    """
    keys = [*group_cols, bound_col]
    fact_values = facts.select(
        *keys, *(measure.alias(name) for name, measure in measures.items())
    )
    query_keys = queries.select(*keys, F.lit(True).alias("_asked"))
    subtotals = (
        fact_values.unionByName(query_keys, allowMissingColumns=True)
        .dropna(subset=keys)
        .groupBy(keys)
        .agg(
            F.max("_asked").alias("_asked"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    totals = with_running_totals(subtotals, group_cols, [bound_col], list(measures))
    return totals.filter("_asked").select(
        *keys, *(F.col(f"{name}_through").alias(name) for name in measures)
    )
