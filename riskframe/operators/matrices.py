"""Helpers for processing numeric columns with NumPy on executors, in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql_text import sql_array, quote
from riskframe.operators.columns import rewrite_columns

# Buffer batches until they reach this many cells (32 MB), so that each partial result aggregates more rows.
_CELLS_PER_BLOCK = 4_000_000

# Partial sums use a two-level tree aggregation, so that no single task has to read all of them.
_MERGE_FAN_IN = 512


def as_array(columns: Sequence[str]) -> Column:
    """Pack columns into one array of doubles, which transfers to Python faster than separate columns."""
    return F.expr(sql_array(f"double({quote(name)})" for name in columns))


def unpack_array(df: DataFrame, array_column: str, columns: Sequence[str]) -> DataFrame:
    """Replace an array column with one column per element."""
    return rewrite_columns(
        df,
        {name: f"{array_column}[{i}]" for i, name in enumerate(columns)},
        drop=[array_column],
    )


def to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a NumPy matrix. Null elements become NaN."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), values.size // max(len(arrays), 1))


def to_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_rows(
    function: Callable[[np.ndarray], np.ndarray], arrays: Column, return_type: str
) -> Column:
    """Apply a vectorised function that returns one scalar or one array per matrix row."""

    def apply(batch: pa.Array) -> pa.Array:
        result = function(to_matrix(batch))
        return pa.array(result) if result.ndim == 1 else to_arrays(result)

    return F.arrow_udf(apply, return_type)(arrays)


def summarize_blocks(
    df: DataFrame,
    columns: Sequence[str],
    summarize: Callable[[np.ndarray], Iterable[Mapping[str, object]]],
    schema: str,
) -> DataFrame:
    """Run a map-side aggregation: `summarize` reduces each block of rows to partial results for Spark to merge."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            for partial in summarize(block):
                yield pa.record_batch(dict(partial))

    return df.select(as_array(columns).alias("row")).mapInArrow(
        summarize_partition, schema
    )


def sum_blocks(
    df: DataFrame,
    columns: Sequence[str],
    sum_fn: Callable[[np.ndarray], Iterable[tuple[int, np.ndarray]]],
) -> dict[int, np.ndarray]:
    """Sum the (slot, array) pairs that `sum_fn` yields for each block by slot, and collect the flattened totals.

    The number and size of the slots must not depend on the number of rows.
    """

    def compute_partial_sums(block: np.ndarray) -> Iterator[dict]:
        for slot, values in sum_fn(block):
            yield {"slot": [int(slot)], "sums": to_arrays(np.reshape(values, (1, -1)))}

    total = Summarizer.sum(F.col("sums")).alias("sums")
    merged = (
        summarize_blocks(
            df, columns, compute_partial_sums, "slot long, sums array<double>"
        )
        .withColumns(
            {
                "sums": array_to_vector("sums"),
                "branch": F.spark_partition_id() % _MERGE_FAN_IN,
            }
        )
        .groupBy("slot", "branch")
        .agg(total)
        .groupBy("slot")
        .agg(total)
        .withColumn("sums", vector_to_array("sums"))
        .toArrow()
    )
    return dict(sorted(zip(merged["slot"].to_pylist(), merged["sums"].to_numpy())))


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        if batch.num_rows:
            buffer.append(to_matrix(batch.column(0)))
        if sum(matrix.size for matrix in buffer) >= _CELLS_PER_BLOCK:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)
