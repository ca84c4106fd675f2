"""Mutual information between features and a 0/1 label, in nats."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.functions.scalar import digamma
from riskframe.functions.sql_text import quote
from riskframe.operators.binning import (
    bin_aggregates,
    landmark_bin_sql,
    with_distinct_count,
)
from riskframe.operators.columns import columns_except, rewrite_columns, split_by_type
from riskframe.operators.evidence import level_counts
from riskframe.operators.matrices import (
    as_array,
    sum_blocks,
    summarize_blocks,
    to_matrix,
)
from riskframe.operators.profiling import ClassCounts, class_counts
from riskframe.operators.quantiles import compute_quantile_boundaries
from riskframe.operators.reshape import create_metadata_df, union_all
from riskframe.sources.storage import materialize

_VALUES_PER_STRETCH = 400_000
_DRAWS_PER_STRETCH = 16

_PIECE_SCHEMA = (
    "column_no long, stretch long, class long, values array<double>, counts array<long>"
)
_STRETCH_SCHEMA = f"{_PIECE_SCHEMA}, is_open array<boolean>, terms array<struct<size: long, weight: long>>"


def binned_information(
    df: DataFrame, columns: Sequence[str], label: str, bins: int = 10
) -> DataFrame:
    """Estimate mutual information by binning, returning `n_bins` and `mi` per `column_name`.

    String columns, and numeric columns with at most `bins` distinct values, get one bin per value. Other numeric
    columns are split at exact quantiles. Nulls get a separate bin.
    """
    numeric_columns, string_columns = split_by_type(df, columns)
    count_dfs = [level_counts(df, string_columns, label)]
    if numeric_columns:
        boundaries = with_distinct_count(
            compute_quantile_boundaries(
                df, numeric_columns, [bins], label, few_values=bins
            )
        )
        bin_id = f"IF(isnull(value), -1, IF(n_distinct <= {bins}, rows_before, {landmark_bin_sql(bins)}))"
        count_dfs.append(
            boundaries.groupBy("column_name", F.expr(bin_id)).agg(*bin_aggregates())
        )
    all_bins = union_all(
        count_df.select("column_name", "n_rows", "events") for count_df in count_dfs
    )
    return _mutual_information_from_bins(all_bins, class_counts(df, label))


def indicator_mutual_information(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Compute `mi` for each one-hot indicator from level counts, without encoding the data.

    Each column's first level is dropped. `column_name` is the indicator's feature name; `source` and `level`
    identify its original column and value.
    """
    classes = class_counts(df, label)
    levels = materialize(level_counts(df, columns, label).dropna())
    first_levels = levels.groupBy("column_name").agg(F.min("level").alias("level"))
    # Safe to broadcast: there is only one first level per column.
    bins = levels.join(
        F.broadcast(first_levels), ["column_name", "level"], "left_anti"
    ).selectExpr(
        "concat(column_name, '_', level) AS column_name",
        "column_name AS source",
        "level",
        f"stack(2, n_rows, events, {classes.total} - n_rows, {classes.events} - events) AS (n_rows, events)",
    )
    return _mutual_information_from_bins(bins.where("n_rows > 0"), classes)


def _mutual_information_from_bins(bins: DataFrame, classes: ClassCounts) -> DataFrame:
    terms = " + ".join(
        f"IF({n_joint} > 0, {n_joint} * ln(double({n_joint}) * {classes.total} / (double(n_rows) * {n_class})), 0D)"
        for n_joint, n_class in (
            ("events", classes.events),
            ("(n_rows - events)", classes.nonevents),
        )
    )
    return bins.groupBy(columns_except(bins, ["n_rows", "events"])).agg(
        F.count("*").cast("int").alias("n_bins"),
        F.expr(f"greatest(0D, sum({terms}) / sum(n_rows)) AS mi"),
    )


def select_top_k_features(scores: DataFrame, k: int) -> DataFrame:
    """Return the top `k` columns by `mi`, with their rank in `place`. Ties at ten decimals are broken by name."""
    order = [F.round("mi", 10).desc(), F.col("column_name")]
    return (
        scores.orderBy(order)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def knn_mutual_information(
    df: DataFrame, columns: Sequence[str], label: str, k: int = 3
) -> DataFrame:
    """Return `n_rows` and `mi` per numeric column, using the k-nearest-neighbour estimator (Ross, 2014).

    For each value, find the smallest surrounding interval that contains `k` other rows of the same class. Fewer
    total rows in that interval imply higher mutual information. Ties are counted in full rather than broken by
    noise (Gao et al., 2017), so the estimate is deterministic and duplicate values are processed once. Nulls and
    classes with a single sample are excluded.

    Values are range-partitioned as arrays in a single shuffle, so no task sorts an entire column. Only a few
    boundary values per range are collected to the driver. `df` is scanned several times and must be deterministic.
    """
    input_columns = [*columns, label]
    sizes = {
        class_id: np.where(n > 1, n, 0)
        for class_id, n in _sum_block_counts(df, input_columns, _class_sizes).items()
    }
    n_rows = sum(sizes.values(), np.zeros(len(columns), int))
    count_fn = partial(
        _count_values_by_range,
        cuts=_sample_range_bounds(df, columns, n_rows.max(initial=0)),
        sizes=sizes,
    )
    schema = to_arrow_schema(StructType.fromDDL(_STRETCH_SCHEMA))
    range_results = materialize(
        summarize_blocks(df, input_columns, count_fn, _PIECE_SCHEMA)
        .groupBy("column_no", "stretch")
        .applyInArrow(
            lambda partials: _search_range(partials, k, schema), _STRETCH_SCHEMA
        )
    )
    boundary_terms = _boundary_terms(
        df, input_columns, range_results.drop("terms").toArrow(), sizes, k
    )
    terms = range_results.selectExpr("column_no", "inline(terms)").union(
        create_metadata_df(
            df.sparkSession, boundary_terms, "column_no long, size long, weight long"
        )
    )
    totals = create_metadata_df(
        df.sparkSession,
        zip(count(), columns, n_rows.tolist()),
        "column_no long, column_name string, n_rows long",
    )
    term_sums = terms.groupBy("column_no").agg(
        F.sum(F.col("weight") * digamma(F.col("size"))).alias("evidence")
    )
    mi = digamma(F.col("n_rows")) + F.col("evidence") / F.col("n_rows")
    return totals.join(term_sums, "column_no").select(
        "column_name", "n_rows", F.greatest(mi, F.lit(0.0)).alias("mi")
    )


def jittered_knn_mutual_information(
    df: DataFrame, columns: Sequence[str], label: str, key: str = "id"
) -> DataFrame:
    """Compute the k-NN estimate for standardised columns, breaking ties with a small jitter hashed from `key`."""
    jitter_exprs = {
        name: f"{quote(name)} + xxhash64({col_idx}, {key}) * 1e-28"
        for col_idx, name in enumerate(columns)
    }
    return knn_mutual_information(rewrite_columns(df, jitter_exprs), columns, label)


def _sum_block_counts(
    df: DataFrame, columns: Sequence[str], counts: Callable
) -> dict[int, np.ndarray]:
    """Sum counts with `sum_blocks` and round the totals to integers to remove floating-point error."""
    return {
        slot: np.rint(total).astype(int)
        for slot, total in sum_blocks(df, columns, counts).items()
    }


def _class_sizes(block: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each class with its non-null count per column. The block's last column is the label."""
    labels = block[:, -1]
    is_present = ~np.isnan(block)
    for class_id in np.unique(labels[is_present[:, -1]]):
        yield class_id, is_present[labels == class_id, :-1].sum(axis=0, dtype=float)


def _sample_range_bounds(
    df: DataFrame, columns: Sequence[str], n_rows: int
) -> list[np.ndarray]:
    """Sample bounds that split each column into ranges with similar row counts. They affect only performance."""
    if n_rows <= _VALUES_PER_STRETCH:
        return [np.empty(0)] * len(columns)
    sample = (
        df.sample(min(1.0, _DRAWS_PER_STRETCH / _VALUES_PER_STRETCH), seed=0)
        .select(as_array(columns))
        .toArrow()
    )
    sorted_sample = np.sort(
        to_matrix(sample.column(0).combine_chunks()).reshape(-1, len(columns)), axis=0
    )
    return [
        np.unique(cuts[~np.isnan(cuts)])
        for cuts in sorted_sample[_DRAWS_PER_STRETCH::_DRAWS_PER_STRETCH].T
    ]


def _class_values(
    block: np.ndarray, sizes: Mapping[int, np.ndarray]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (column index, class, non-null values) from the block for each column and class with a nonzero size."""
    for class_id, column_counts in sizes.items():
        for col_idx, values in enumerate(block[block[:, -1] == class_id, :-1].T.copy()):
            if column_counts[col_idx]:
                yield col_idx, class_id, values[~np.isnan(values)]


def _count_values_by_range(
    block: np.ndarray, cuts: Sequence[np.ndarray], sizes: Mapping[int, np.ndarray]
) -> Iterator[dict]:
    """Yield a block's distinct `values` and their `counts`, grouped by column, range (`stretch`) and class."""
    for col_idx, class_id, values in _class_values(block, sizes):
        if values.size:
            values, counts = np.unique(values, return_counts=True)
            offsets = np.unique(
                np.r_[0, np.searchsorted(values, cuts[col_idx]), len(values)]
            ).astype(np.int32)
            range_ids = np.searchsorted(
                cuts[col_idx], values[offsets[:-1]], side="right"
            )
            yield {
                "column_no": np.full(len(range_ids), col_idx),
                "stretch": range_ids,
                "class": np.full(len(range_ids), class_id),
                "values": pa.ListArray.from_arrays(offsets, values),
                "counts": pa.ListArray.from_arrays(offsets, counts),
            }


def _search_range(partials: pa.Table, k: int, schema: pa.Schema) -> pa.Table:
    """Run the k-NN search within one range, returning each class's interior `terms` and boundary values.

    The `k` values at each end may have neighbours in another range, so they are marked unresolved (`is_open`).
    The boundary includes those values and the next `k` inward, which may be their neighbours.
    """
    all_values, all_counts = _merge_value_counts(partials)
    cumulative_counts = np.r_[0, np.cumsum(all_counts)]
    results = []
    for key in (
        partials.group_by(["column_no", "stretch", "class"], use_threads=False)
        .aggregate([])
        .to_pylist()
    ):
        values, counts = _merge_value_counts(
            partials.filter(pc.equal(partials["class"], key["class"]))
        )
        edge_distance = np.minimum(np.arange(len(values)), np.arange(len(values))[::-1])
        interior, is_boundary = slice(k, -k), edge_distance < 2 * k
        low, high, n_same_class = (
            array[interior] for array in _neighbourhoods(values, counts, k)
        )
        start = np.searchsorted(all_values, low)
        end = np.searchsorted(all_values, high, side="right")
        terms = _terms(
            n_same_class,
            cumulative_counts[end] - cumulative_counts[start] - 1,
            counts[interior],
        )
        boundary = {
            "values": values[is_boundary],
            "counts": counts[is_boundary],
            "is_open": edge_distance[is_boundary] < k,
        }
        results.append({**key, **boundary, "terms": terms})
    return pa.Table.from_pylist(results, schema)


def _boundary_terms(
    df: DataFrame,
    input_columns: Sequence[str],
    boundaries: pa.Table,
    sizes: Mapping[int, np.ndarray],
    k: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (column index, size, weight) terms for the class sizes and unresolved boundary values, using one scan."""
    merged_boundaries = defaultdict(list)
    by_column = defaultdict(list)
    for boundary in boundaries.sort_by("stretch").to_pylist():
        merged_boundaries[boundary["column_no"], boundary["class"]] += zip(
            boundary["values"], boundary["counts"], boundary["is_open"]
        )
    for (col_idx, class_id), boundary in merged_boundaries.items():
        values, counts, is_unresolved = map(np.array, zip(*boundary))
        by_column[col_idx].append(
            [
                array[is_unresolved]
                for array in (*_neighbourhoods(values, counts, k), counts)
            ]
        )
        yield col_idx, int(sizes[class_id][col_idx]), -int(sizes[class_id][col_idx])
    intervals = {
        col_idx: list(map(np.concatenate, zip(*arrays)))
        for col_idx, arrays in by_column.items()
    }

    def count_rows_in_intervals(block: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for col_idx, _, values in _class_values(block, sizes):
            values, (low, high, *_) = np.sort(values), intervals[col_idx]
            yield col_idx, (
                np.searchsorted(values, high, side="right")
                - np.searchsorted(values, low)
            ).astype(float)

    for col_idx, interval_counts in _sum_block_counts(
        df, input_columns, count_rows_in_intervals
    ).items():
        *_, n_same_class, counts = intervals[col_idx]
        yield from (
            (col_idx, *term)
            for term in _terms(n_same_class, interval_counts - 1, counts)
        )


def _neighbourhoods(
    values: np.ndarray, counts: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the k-NN interval bounds and same-class neighbour counts for a class's sorted distinct values."""
    k = min(k, counts.sum() - 1)
    repeats = np.minimum(counts, k + 1)
    padded = np.pad(np.repeat(values, repeats), k, constant_values=np.nan)
    idx = np.cumsum(repeats) - repeats
    # A row and its k nearest neighbours form one of the k + 1 sliding windows of length k + 1 that contain it.
    radii = (
        np.maximum(values - padded[start:][idx], padded[start + k :][idx] - values)
        for start in range(k + 1)
    )
    radius = np.where(counts > k, 0.0, reduce(np.fmin, radii, np.inf))
    low = np.fmax(values - radius, -np.inf)
    high = np.fmin(values + radius, np.inf)
    n_same_class = counts - 1
    for offset in range(1, k + 1):
        distance = values[offset:] - values[:-offset]
        includes_lower = distance <= radius[offset:]
        includes_upper = distance <= radius[:-offset]
        n_same_class[offset:] += counts[:-offset] * includes_lower
        n_same_class[:-offset] += counts[offset:] * includes_upper
        # Rounding error can make value +/- radius exclude the neighbour that set the radius, so include it explicitly.
        np.copyto(
            low[offset:],
            values[:-offset],
            where=includes_lower & (values[:-offset] < low[offset:]),
        )
        np.copyto(
            high[:-offset],
            values[offset:],
            where=includes_upper & (values[offset:] > high[:-offset]),
        )
    return low, high, n_same_class


def _terms(
    n_same_class: np.ndarray, n_all_classes: np.ndarray, counts: np.ndarray
) -> list[tuple[int, int]]:
    """Return (`size`, `weight`) pairs, where `weight` is the coefficient of digamma(`size`) in the estimator's sum."""
    sizes, weights = _sum_by_key(
        np.r_[n_same_class, n_all_classes], np.r_[counts, -counts]
    )
    return list(zip(sizes.tolist(), weights.tolist()))


def _merge_value_counts(partials: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _sum_by_key(
        *(pc.list_flatten(partials[name]).to_numpy() for name in ("values", "counts"))
    )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the values for each key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1]])
    return keys[starts], np.add.reduceat(values[order], starts)
