"""Null-safe scalar expressions that behave the same with ANSI mode on or off."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN that returns the value of the first matching rule. A null condition does not match."""
    (condition, value), *remaining_rules = rules
    case_expr = F.when(condition, value)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def map_values(column: Column, mapping: Mapping[object, object]) -> Column:
    """Map values by exact match. Unmapped values become null."""
    return first_match((column == source, target) for source, target in mapping.items())


def position_in(column: Column, levels: Sequence[str]) -> Column:
    """Return the zero-based index of the value in `levels`, or null if it is not found."""
    return (F.nullif(F.array_position(F.lit(list(levels)), column), F.lit(0)) - 1).cast(
        "int"
    )


def sentinel_to_null(column: Column, sentinel: float) -> Column:
    """Replace a sentinel value with null."""
    return F.when(column != sentinel, column)


def replace_infinite(column: Column, replacement: float | None = 0.0) -> Column:
    """Replace positive and negative infinity, preserving nulls."""
    return F.when(F.abs(column) == float("inf"), replacement).otherwise(column)


def is_true_null_safe(condition: Column) -> Column:
    """Return whether the condition is true, treating null as false."""
    return condition.eqNullSafe(True)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 on null input, division by zero or overflow."""
    return F.coalesce(
        replace_infinite(F.try_divide(numerator, denominator)), F.lit(0.0)
    )


def percent_of(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return F.try_divide(part, total) * 100


def deviation_from_mean(value: Column, mean: Column) -> Column:
    """Return `value - mean`, treating floating-point summation error as 0 so the sign is independent of row order."""
    deviation = value - mean
    return F.when(F.abs(deviation) <= F.abs(mean) * 1e-13, 0.0).otherwise(deviation)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def digamma(x: Column) -> Column:
    """Approximate digamma for x >= 1 to about 1e-10, using six recurrence steps and the asymptotic series."""
    shifted = x.cast("double") + 6
    inverse_square = 1 / (shifted * shifted)
    tail = inverse_square * (
        1 / 12
        - inverse_square * (1 / 120 - inverse_square * (1 / 252 - inverse_square / 240))
    )
    return (
        F.log(shifted)
        - 0.5 / shifted
        - tail
        - sum(1 / (shifted - step) for step in range(1, 7))
    )
