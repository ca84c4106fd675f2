"""Helpers for building safely escaped SQL fragments.

The tables have hundreds of columns. Passing SQL strings to the JVM in a single `selectExpr` is much faster than
building the same number of `Column` objects, so wide projections are written as SQL strings.
"""

import math
import re
from collections.abc import Iterable, Sequence

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .,:/()-]*")
_TERMS_PER_GROUP = 32


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | int | bool | None) -> str:
    """Format a Python scalar as a SQL literal with exactly the same value."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Hex literals are unaffected by quoting rules, escape settings and ${variable} substitution.
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return f"({value})"


def sql_array(expressions: Iterable[str]) -> str:
    """Build an `array(...)` expression from SQL expressions."""
    return f"array({', '.join(expressions)})"


def sql_sum(terms: Sequence[str]) -> str:
    """Sum SQL expressions. Long sums are grouped into a tree because a single chain is too deep for the analyzer."""
    if len(terms) <= _TERMS_PER_GROUP:
        return f"({' + '.join(terms)})"
    return sql_sum(
        [
            sql_sum(terms[i : i + _TERMS_PER_GROUP])
            for i in range(0, len(terms), _TERMS_PER_GROUP)
        ]
    )
