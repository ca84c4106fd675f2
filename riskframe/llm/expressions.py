"""Column expression helpers for operators built on native Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. In higher-order functions Spark would recompute it on each use."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def split_characters(text: Column) -> Column:
    """Split a non-empty string into an array of strings, one per code point."""
    return F.split(text, "")


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty integer array.

    Each append copies the array, so long arrays are processed in chunks to avoid quadratic runtime.
    """

    def compute_prefix_sums(initial: Column, values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_chunks(values: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(values), F.lit(_CHUNK_SIZE)),
            lambda start: F.slice(values, start, _CHUNK_SIZE),
        )

    def accumulate_chunks(chunks: Column) -> Column:
        offsets = F.slice(
            compute_prefix_sums(F.lit(0), F.transform(chunks, total)), 1, F.size(chunks)
        )
        return F.flatten(
            F.zip_with(
                offsets,
                chunks,
                lambda offset, chunk: F.slice(
                    compute_prefix_sums(offset, chunk), 2, _CHUNK_SIZE
                ),
            )
        )

    return let(let(numbers, split_into_chunks), accumulate_chunks)
