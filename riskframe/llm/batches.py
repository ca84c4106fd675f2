"""Helpers for processing Arrow text batches on executors, with memory bounded by block size rather than batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Number of text bytes or list elements processed at a time. A single larger value is never split.
BLOCK_SIZE = 2 * 1024 * 1024

# By default Spark allows Arrow batches of up to 64 MB, and both the JVM and the Python worker hold several copies.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = str(4 * BLOCK_SIZE)


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and zero-based offsets for an array of non-null values."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert value lengths to start offsets, followed by the end offset of the last value."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def blocks(values: pa.Array) -> Iterator[pa.Array]:
    """Split an array of non-null strings or lists into consecutive slices of roughly `BLOCK_SIZE`."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    block_ids = lengths_to_offsets(sizes.to_numpy())[:-1] // BLOCK_SIZE
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(block_ids)) + 1, len(values)]
    ):
        yield values[start:end]


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system.

    Python workers are reused across tasks, so each allocator would otherwise retain its peak allocation.
    This also switches the worker's Arrow memory pool to NumPy's allocator, so each can reuse memory the other frees.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def map_blocks(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply `func` block by block to a column of non-null strings or lists. It must return one value per row.

    The UDF is marked nondeterministic only to stop the optimizer from re-evaluating it for each use of its result.
    Sets the session's Arrow batch size limit to 8 MB unless it is already configured.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, _BATCH_BYTES))

    def process_batch(batch: pa.Array) -> pa.Array:
        release_memory()
        result = pa.concat_arrays([func(block) for block in blocks(batch)])
        release_memory()
        return result

    return F.arrow_udf(process_batch, return_type).asNondeterministic()(column)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with the same non-null integer keys.

    Each group is buffered in memory, so the caller must keep groups small.
    """
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        if batch.num_rows:
            key_changed = np.any(
                [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
            )
            group_starts = [0, *np.flatnonzero(key_changed) + 1]
            yield from (batch[start:end] for start, end in pairwise(group_starts))
            pending_group = batch[group_starts[-1] :]
    if pending_group is not None:
        yield pending_group
    release_memory()
