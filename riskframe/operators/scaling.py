"""Feature standardisation. Unlike MLlib's scaler, this uses the population standard deviation and preserves nulls."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from riskframe.functions.sql_text import literal, quote
from riskframe.operators.columns import rewrite_columns
from riskframe.operators.fitted import FittedTransformer
from riskframe.operators.imputation import fit_median_imputer
from riskframe.operators.profiling import column_moments


class ScaleModel(FittedTransformer):
    """Standardises each column using its training mean and standard deviation."""

    def _transform(self, df: DataFrame) -> DataFrame:
        scaled_exprs = {
            name: f"(double({quote(name)}) - {literal(mean)}) / {literal(std)}"
            for name, (mean, std) in self.state.items()
        }
        return rewrite_columns(df, scaled_exprs)


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> ScaleModel:
    """Fit a standard scaler. Constant columns are only centred; columns that are all null in training become null."""
    return ScaleModel(
        {
            name: [moments.mean, moments.std or 1.0]
            for name, moments in column_moments(df, columns).items()
        }
    )


def fit_fill_and_scale(df: DataFrame, columns: Sequence[str]) -> PipelineModel:
    """Fit a median imputer (0 for all-null columns), then a scaler, for distance-based and regularised models."""
    imputer = fit_median_imputer(df, columns, default=0.0)
    return PipelineModel([imputer, fit_scaler(imputer.transform(df), columns)])
