"""Exact quantiles of tables too large for `percentile`, which holds all of a column's values in one task.

Quantile k/d of m sorted values lies at zero-based position k(m - 1)/d, with linear interpolation. A split into d
equal parts is fully determined by its *boundary values*: the distinct values on either side of each such position,
with the number of rows at and below them. There are only a few per cut point, regardless of the row count.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.matrices import summarize_blocks
from riskframe.operators.ranking import with_running_totals

# Nearby doubles share their leading bits. The first pass buckets values by sign, exponent and six bits of the
# mantissa, giving at most 2**18 ranges. Later passes split a range by ten more bits, or into individual values
# once its row count is small enough.
_INITIAL_SHIFT = 46
_BITS_PER_PASS = 10
_RESOLVABLE_ROWS = 2**16

_COUNTS_SCHEMA = (
    "column_no long, parent long, parent_rows_before long, parent_events_before long, parent_n_values long, "
    "cell long, low double, high double, n_rows long, events long"
)
_NULL_BUCKET = -1


def is_near_quantile_boundary(
    part_counts: Sequence[int], lookback: str = "1"
) -> Column:
    """Return a predicate that is true if a cut point falls on a value's rows or the preceding `lookback` rows.

    The cut points of every count in `part_counts` are checked.
    """
    # With positions multiplied by the part count, cut points are the multiples of n_values - 1. The remainder is
    # the distance from the first of these rows to the next cut point.
    template = f"pmod(({lookback} - rows_before) * {{0}}, greatest(n_values - 1, 1)) < (n_rows + {lookback}) * {{0}}"
    # Skip counts that divide a larger count, since their cut points are already covered. This keeps the generated
    # code small enough for the JVM to compile.
    required_counts = (
        count
        for count in part_counts
        if not any(other > count and other % count == 0 for other in part_counts)
    )
    return F.expr(" OR ".join(map(template.format, required_counts)))


def quantile(k: int | str, parts: int) -> Column:
    """Aggregate a group's boundary values into quantile k/parts. `k` may be SQL over the grouping columns."""
    position = f"{k} * (n_values - 1) div {parts}"
    low = f"max(IF(rows_before <= {position}, value, NULL))"
    high = f"max(IF(rows_before <= {position} + 1, value, NULL))"
    return F.expr(
        f"{low} + ({high} - {low}) * ({k} * (max(n_values) - 1) % {parts} / {parts})"
    )


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Return each distinct non-null `value` per group with `n_rows`, `rows_before` and the group's `n_values`.

    Use this for grouped quantiles when the groups depend on the data and may have high cardinality.
    """
    grouped = df.filter(F.col(column).isNotNull()).groupBy(
        *group_cols, F.col(column).alias("value")
    )
    totals = with_running_totals(
        grouped.agg(F.count("*").alias("n_rows")), group_cols, ["value"], ["n_rows"]
    )
    return totals.selectExpr(
        *group_cols,
        "value",
        "n_rows",
        "n_rows_through - n_rows AS rows_before",
        "n_rows_total AS n_values",
    )


def compute_quantile_boundaries(
    df: DataFrame,
    columns: Sequence[str],
    part_counts: Sequence[int],
    label: str | None = None,
    few_values: int = 0,
) -> DataFrame:
    """Compute the boundary values for multiple columns and part counts at once, without shuffling the table.

    Returns `column_name`, `value`, `n_rows`, `rows_before` and `n_values`; `events` and `events_before` count the
    rows whose `label` is 1. A column with nulls gets one extra row with a null value. If a column has at most
    `few_values` distinct values, all of them are returned.
    """
    return df.sparkSession.createDataFrame(
        _find_quantile_boundaries(df, columns, part_counts, label, few_values)
    )


class OrderStatistics(NamedTuple):
    """A column's boundary values for one part count, in ascending order.

    If `is_complete` is true, `values` contains every distinct value in the column.
    """

    parts: int
    values: list[float]
    rows_before: list[int]
    n_values: int
    is_complete: bool

    def at(self, position: int) -> float:
        return self.values[bisect_right(self.rows_before, position) - 1]

    def lower(self, k: int) -> float:
        """Return the observed value at or just before quantile k/parts."""
        return self.at(k * (self.n_values - 1) // self.parts)

    def quantile(self, k: int) -> float:
        """Return quantile k/parts using linear interpolation."""
        position, remainder = divmod(k * (self.n_values - 1), self.parts)
        low = self.at(position)
        return (
            low + (self.at(position + 1) - low) * (remainder / self.parts)
            if remainder
            else low
        )


def order_statistics(
    df: DataFrame, columns: Sequence[str], parts: int, few_values: int = 0
) -> dict[str, OrderStatistics]:
    """Return the order statistics of each column that has non-null values.

    If a column has at most `few_values` distinct values, all of them are included.
    """
    by_column = defaultdict(list)
    for boundary in (
        _find_quantile_boundaries(df, columns, [parts], None, few_values)
        .drop_null()
        .sort_by("value")
        .to_pylist()
    ):
        by_column[boundary["column_name"]].append(boundary)

    def build_statistics(boundaries: list[dict]) -> OrderStatistics:
        values, rows_before, n_rows = (
            [row[name] for row in boundaries]
            for name in ("value", "rows_before", "n_rows")
        )
        return OrderStatistics(
            parts,
            values,
            rows_before,
            boundaries[0]["n_values"],
            sum(n_rows) == boundaries[0]["n_values"],
        )

    return {
        name: build_statistics(by_column[name]) for name in columns if name in by_column
    }


def column_quantiles(
    df: DataFrame, columns: Sequence[str], parts: int
) -> dict[str, list[float]]:
    """Return quantiles 0, 1/parts, ..., 1 of each column that has non-null values."""
    stats_by_column = order_statistics(df, columns, parts)
    return {
        name: [stats.quantile(k) for k in range(parts + 1)]
        for name, stats in stats_by_column.items()
    }


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column that has non-null values."""
    return {
        name: quantiles[1]
        for name, quantiles in column_quantiles(df, columns, 2).items()
    }


def _find_quantile_boundaries(
    df: DataFrame,
    columns: Sequence[str],
    part_counts: Sequence[int],
    label: str | None = None,
    few_values: int = 0,
) -> pa.Table:
    """Find boundary values by radix selection: count rows per range, then subdivide ranges that contain a boundary.

    Two scans suffice for millions of rows and about four for hundreds of billions. Only the selected ranges are
    collected, and their number depends only on `part_counts` and `few_values`. Every scan must see the same values,
    so the result of a floating-point aggregation must be materialized first.
    """
    full_range = {
        "low": -np.inf,
        "high": np.inf,
        "rows_before": 0,
        "events_before": 0,
        "n_values": 0,
    }
    ranges = pa.Table.from_pylist(
        [{"column_no": column_no, **full_range} for column_no in range(len(columns))]
    )
    shifts = np.full(len(columns), _INITIAL_SHIFT)
    resolved = []
    while ranges.num_rows:
        column_numbers = np.unique(ranges["column_no"]).tolist()
        scan_cols = [columns[column_no] for column_no in column_numbers] + (
            [label] if label else []
        )
        parents = {name: ranges[name].to_numpy() for name in ranges.column_names} | {
            "shift": shifts
        }
        count_buckets = partial(
            _count_radix_buckets,
            numbers=column_numbers,
            parents=parents,
            with_nulls=not resolved,
        )
        buckets = _compute_bucket_offsets(
            summarize_blocks(df, scan_cols, count_buckets, _COUNTS_SCHEMA)
        )
        # Always keep a range's first bucket, because it may follow a cut point in the previous range.
        is_candidate = is_near_quantile_boundary(part_counts, "previous_rows") | F.expr(
            f"previous_rows = 0 OR siblings <= {few_values}"
        )
        candidates = buckets.filter(is_candidate).toArrow()
        needs_split = pc.fill_null(
            pc.less(candidates["low"], candidates["high"]), False
        )
        resolved.append(candidates.filter(pc.invert(needs_split)))
        ranges = candidates.filter(needs_split).sort_by(
            [("column_no", "ascending"), ("low", "ascending")]
        )
        shifts = _next_shifts(ranges)
    boundaries = pa.concat_tables(resolved)
    counts = {
        name: boundaries[name]
        for name in ("n_rows", "rows_before", "n_values", "events", "events_before")
    }
    return pa.table(
        {
            "column_name": pc.take(list(columns), boundaries["column_no"]),
            "value": boundaries["low"],
            **counts,
        }
    )


def _next_shifts(ranges: pa.Table) -> np.ndarray:
    """Return the number of trailing bits that the next pass ignores within each range."""
    low, high = (ranges[bound].to_numpy().view(np.int64) for bound in ("low", "high"))
    differing_bits = np.frexp(np.abs(high - low))[1].astype(np.int64)
    return np.where(
        ranges["n_rows"].to_numpy() <= _RESOLVABLE_ROWS,
        0,
        np.maximum(differing_bits - _BITS_PER_PASS, 0),
    )


def _count_radix_buckets(
    block: np.ndarray,
    numbers: Sequence[int],
    parents: Mapping[str, np.ndarray],
    with_nulls: bool,
) -> Iterator[dict]:
    """Count one block's values per radix bucket (`cell`), a subdivision of a parent range.

    The block holds the columns indexed by `numbers`, followed by the optional label. `parents` lists the unresolved
    ranges, sorted by column and value. Each bucket includes its parent's offsets to avoid a join.
    """
    is_event = (
        block[:, -1] == 1
        if block.shape[1] > len(numbers)
        else np.zeros(len(block), bool)
    )
    for column_no, values in zip(numbers, block.T):
        is_null = np.isnan(values)
        if with_nulls and is_null.any():
            yield _build_null_bucket(
                column_no, int(is_null.sum()), int((is_null & is_event).sum())
            )
        # Adding zero normalizes -0.0 to 0.0, since their bit patterns differ.
        distinct, n_rows = np.unique(values[~is_null] + 0.0, return_counts=True)
        first, end = np.searchsorted(parents["column_no"], [column_no, column_no + 1])
        parent = (
            first
            + np.searchsorted(parents["low"][first:end], distinct, side="right")
            - 1
        )
        in_range = (parent >= first) & (distinct <= parents["high"][parent])
        distinct, n_rows, parent = (
            distinct[in_range],
            n_rows[in_range],
            parent[in_range],
        )
        if not distinct.size:
            continue
        bucket = distinct.view(np.int64) >> parents["shift"][parent]
        starts = np.flatnonzero(
            np.r_[True, (bucket[1:] != bucket[:-1]) | (parent[1:] != parent[:-1])]
        )
        low, high, parent = (
            distinct[starts],
            np.maximum.reduceat(distinct, starts),
            parent[starts],
        )
        event_values = np.sort(values[is_event & ~is_null])
        yield {
            "column_no": parents["column_no"][parent],
            "parent": parent,
            **{
                f"parent_{name}": parents[name][parent]
                for name in ("rows_before", "events_before", "n_values")
            },
            "cell": bucket[starts],
            "low": low,
            "high": high,
            "n_rows": np.add.reduceat(n_rows, starts),
            "events": np.searchsorted(event_values, high, side="right")
            - np.searchsorted(event_values, low),
        }


def _build_null_bucket(column_no: int, n_rows: int, n_events: int) -> dict:
    return {
        "column_no": [column_no],
        "parent": [_NULL_BUCKET],
        **dict.fromkeys(
            ("parent_rows_before", "parent_events_before", "parent_n_values", "cell"),
            [0],
        ),
        **dict.fromkeys(("low", "high"), pa.nulls(1, pa.float64())),
        "n_rows": [n_rows],
        "events": [n_events],
    }


def _compute_bucket_offsets(counts: DataFrame) -> DataFrame:
    """Merge the per-block counts and compute each bucket's offsets in its column's sort order."""
    buckets = counts.groupBy(
        "column_no",
        "parent",
        "parent_rows_before",
        "parent_events_before",
        "parent_n_values",
        "cell",
    ).agg(
        *map(
            F.expr,
            (
                "min(low) AS low",
                "max(high) AS high",
                "sum(n_rows) AS n_rows",
                "sum(events) AS events",
            ),
        )
    )
    parent_window = "PARTITION BY column_no, parent ORDER BY low"
    running_window = f"OVER ({parent_window} ROWS UNBOUNDED PRECEDING)"
    full_window = f"OVER ({parent_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return buckets.selectExpr(
        "column_no",
        "low",
        "high",
        "n_rows",
        "events",
        f"parent_rows_before + sum(n_rows) {running_window} - n_rows AS rows_before",
        f"parent_events_before + sum(events) {running_window} - events AS events_before",
        f"greatest(parent_n_values, sum(IF(parent = {_NULL_BUCKET}, 0, n_rows)) {full_window}) AS n_values",
        f"count(*) {full_window} AS siblings",
        f"lag(n_rows, 1, 0) OVER ({parent_window}) AS previous_rows",
    )
