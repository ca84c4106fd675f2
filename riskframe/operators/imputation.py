"""Null imputation with one fitted fill value per column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType

from riskframe.functions.sql_text import literal, quote
from riskframe.operators.columns import rewrite_columns
from riskframe.operators.fitted import FittedTransformer
from riskframe.operators.profiling import profile_values
from riskframe.operators.quantiles import column_medians

# A column with at most this many distinct values is treated as categorical.
MAX_CATEGORICAL_VALUES = 100


class ImputerModel(FittedTransformer):
    """Replaces each column's nulls with a fixed value."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return rewrite_columns(
            df,
            {
                name: f"coalesce({quote(name)}, {literal(fill)})"
                for name, fill in self.state.items()
            },
        )


def fit_median_imputer(
    df: DataFrame, columns: Sequence[str], default: float | None = None
) -> ImputerModel:
    """Fit an imputer that fills nulls with the exact median. Columns with no non-null values use `default`."""
    medians = column_medians(df, columns)
    return ImputerModel({name: medians.get(name, default) for name in columns})


def fit_mode_imputer(
    df: DataFrame, columns: Sequence[str], max_values: int = MAX_CATEGORICAL_VALUES
) -> ImputerModel:
    """Fit a mode imputer for columns with at most `max_values` distinct values. Column types are preserved."""
    modes = {}
    for row in (
        profile_values(df, columns)
        .filter(F.col("n_distinct").between(1, max_values))
        .collect()
    ):
        data_type = df.schema[row.column_name].dataType
        convert = (
            int
            if isinstance(data_type, IntegralType)
            else bool if data_type == BooleanType() else float
        )
        modes[row.column_name] = (
            row.text_mode if row.number_mode is None else convert(row.number_mode)
        )
    return ImputerModel(modes)
