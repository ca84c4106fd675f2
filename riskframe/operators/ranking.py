"""Running totals, row numbers and top-k selection for groups of any size.

A plain window sorts each group in one task, which fails on heavily skewed groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.sources.storage import materialize

_RANGE_PARTITION_COL = "_slice"


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the group's inclusive running total `<col>_through` and overall total `<col>_total` for each of `sum_cols`.

    Rows are range-partitioned evenly along the sort order, regardless of group size. Each partition computes local
    running totals and adds the group's offset from earlier partitions. `order_cols` should be unique within a
    group, so aggregate ties first. Null values count as 0.
    """
    # Range bounds are sampled, so materialize the result: every later read and retry must see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            _RANGE_PARTITION_COL, F.spark_partition_id()
        )
    )
    partition_window = Window.partitionBy(_RANGE_PARTITION_COL, *group_cols).orderBy(
        *order_cols
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # Spark builds the hash table for a plain integer join key in 1 MB. A null-safe key takes a memory page of up
    # to 64 MB.
    same_partition = F.col(_RANGE_PARTITION_COL) == F.col(
        f"_piece{_RANGE_PARTITION_COL}"
    )
    join_conditions = [
        same_partition,
        *(F.col(name).eqNullSafe(F.col(f"_piece{name}")) for name in group_cols),
    ]
    # Only groups that span partitions need offsets, so the broadcast has at most two rows per partition.
    joined = partitioned.join(
        F.broadcast(_compute_partition_offsets(partitioned, group_cols, sum_cols)),
        join_conditions,
        "left",
    )
    zero = F.lit(0)
    total_cols = []
    for name in sum_cols:
        running_total = F.coalesce(F.sum(name).over(running_window), zero) + F.coalesce(
            f"_earlier_{name}", zero
        )
        group_total = F.coalesce(f"_all_{name}", F.sum(name).over(full_window), zero)
        total_cols += [
            running_total.alias(f"{name}_through"),
            group_total.alias(f"{name}_total"),
        ]
    return joined.select(*df.columns, *total_cols)


def _compute_partition_offsets(
    partitioned: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """For each partition of a multi-partition group, return the group's sums over preceding and all partitions."""
    subtotals = partitioned.groupBy(_RANGE_PARTITION_COL, *group_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    group_window = Window.partitionBy(*group_cols).orderBy(_RANGE_PARTITION_COL)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return subtotals.select(
        *(
            F.col(name).alias(f"_piece{name}")
            for name in (_RANGE_PARTITION_COL, *group_cols)
        ),
        *(
            F.sum(name).over(preceding_window).alias(f"_earlier_{name}")
            for name in sum_cols
        ),
        *(F.sum(name).over(full_window).alias(f"_all_{name}") for name in sum_cols),
        F.count("*").over(full_window).alias("_pieces"),
    ).filter("_pieces > 1")


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `place`, a consecutive 1-based row number within each group, and `group_size`."""
    numbered = with_running_totals(
        df.withColumn("_one", F.lit(1)), group_cols, order_cols, ["_one"]
    )
    return numbered.drop("_one").withColumnsRenamed(
        {"_one_through": "place", "_one_total": "group_size"}
    )


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their row number in `place`.

    Spark applies the limit within each task before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def leading_rows(df: DataFrame, order_cols: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows in ascending order, with nulls last."""
    return df.orderBy(*map(F.asc_nulls_last, order_cols)).limit(n)
