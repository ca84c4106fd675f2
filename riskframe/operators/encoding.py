"""One-hot and ordinal encoding of string columns. Levels are case- and whitespace-sensitive."""

import hashlib
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.scalar import position_in
from riskframe.functions.sql_text import sql_array, literal, quote
from riskframe.operators.columns import columns_except
from riskframe.operators.fitted import FittedTransformer
from riskframe.operators.reshape import (
    explode_columns,
    create_metadata_df,
    unpivot_text,
)

# Each level becomes a column, so this limits both the rows collected to the driver and the output width.
MAX_LEVELS = 10_000


class Indicator(NamedTuple):
    """A binary indicator for one level of a categorical column."""

    column: str
    level: str

    @property
    def feature(self) -> str:
        """The display name, `<column>_<level>`, with the level unmodified."""
        return f"{self.column}_{self.level}"

    @property
    def stored_name(self) -> str:
        """A short, portable column name. The hash distinguishes levels that differ only in case or punctuation."""
        slug = re.sub(r"[^a-z0-9]+", "_", self.level.lower())[:32].strip("_")
        return f"{self.column}_{slug}_{hashlib.sha256(self.level.encode()).hexdigest()[:10]}"

    @property
    def condition(self) -> str:
        """A null-safe SQL predicate that checks whether the column equals the level."""
        return f"({quote(self.column)} <=> {literal(self.level)})"

    @property
    def projection(self) -> str:
        """A SQL expression that selects the indicator as a 0/1 column."""
        return f"int{self.condition} AS {quote(self.stored_name)}"


def collect_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect each column's distinct non-null levels in a single scan, sorted by code point."""
    levels = {name: [] for name in columns}
    level_rows = (
        unpivot_text(df, columns).dropna().distinct().take(MAX_LEVELS + 1)
        if columns
        else []
    )
    if len(level_rows) > MAX_LEVELS:
        raise ValueError(
            f"{list(columns)} hold more than {MAX_LEVELS} levels; group rare levels before encoding"
        )
    for name, level in sorted(level_rows):
        levels[name].append(level)
    return levels


def build_indicators(levels: Mapping[str, Sequence[str]]) -> list[Indicator]:
    """Build one indicator per level, sorted by column name and then level."""
    return sorted(
        Indicator(column, level)
        for column, column_levels in levels.items()
        for level in column_levels
    )


class OneHotModel(FittedTransformer):
    """Replaces string columns with 0/1 indicators. Nulls and unseen levels are encoded as all zeros."""

    @property
    def indicators(self) -> list[Indicator]:
        return build_indicators(self.state)

    def feature_names(self, stored_names: Sequence[str]) -> list[str]:
        """Map stored indicator names to display names, leaving other column names unchanged."""
        display_names = {
            indicator.stored_name: indicator.feature for indicator in self.indicators
        }
        return [display_names.get(name, name) for name in stored_names]

    def active_indicators(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the sparse encoding: `keep`, `column_name`, `level` and `feature_no` for each nonzero indicator."""
        lookup_rows = [
            (*indicator, index) for index, indicator in enumerate(self.indicators)
        ]
        lookup = create_metadata_df(
            df.sparkSession,
            lookup_rows,
            "column_name string, level string, feature_no int",
        )
        # Safe to broadcast: `collect_levels` allows at most MAX_LEVELS levels.
        matches = unpivot_text(df, list(self.state), keep).join(
            F.broadcast(lookup), ["column_name", "level"]
        )
        return matches.select(*keep, *lookup.columns)

    def _transform(self, df: DataFrame) -> DataFrame:
        passthrough_columns = map(quote, columns_except(df, self.state))
        return df.selectExpr(
            *passthrough_columns,
            *(indicator.projection for indicator in self.indicators),
        )


def fit_one_hot(
    df: DataFrame, columns: Sequence[str], drop_first: bool = True
) -> OneHotModel:
    """Fit a one-hot encoder. Dropping each column's first level avoids perfectly collinear features."""
    return OneHotModel(
        {
            name: levels[int(drop_first) :]
            for name, levels in collect_levels(df, columns).items()
        }
    )


def encode_ordinals(df: DataFrame, orderings: Mapping[str, Sequence[str]]) -> DataFrame:
    """Encode each level as its position in the column's ordering. Flag rows with any other value as `rejected`."""
    encoded = df.withColumns(
        {name: position_in(F.col(name), levels) for name, levels in orderings.items()}
    )
    return encoded.withColumn(
        "rejected", F.expr(" OR ".join(f"{quote(name)} IS NULL" for name in orderings))
    )


def find_invalid_levels(
    df: DataFrame, orderings: Mapping[str, Sequence[str]], keep: Sequence[str]
) -> DataFrame:
    """Return `keep`, `column_name` and `level` for each null or unknown value that causes a row to be rejected."""
    value_exprs = {
        "level": [quote(name) for name in orderings],
        "listed": [
            f"array_contains({sql_array(map(literal, orderings[name]))}, {quote(name)})"
            for name in orderings
        ],
    }
    return (
        explode_columns(df, list(orderings), value_exprs, keep)
        .filter("listed IS NOT TRUE")
        .drop("listed")
    )
