"""Helpers shared by the tests."""

import contextlib
import io
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def tables_dir(scale: str) -> str:
    """Return the directory containing the lender's tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a 1e-9 relative and absolute tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].type == pa.float64():
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            actual_series = actual[name].to_pandas()
            expected_series = expected[name].to_pandas()
            pd.testing.assert_series_equal(
                actual_series, expected_series, check_exact=True, obj=name
            )


def compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute the area under the ROC curve from average ranks."""
    n_pos = labels.sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def read_pandas(data_dir: str, table: str = "application_train") -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted in ascending order with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def impute_and_standardise(features: pd.DataFrame) -> pd.DataFrame:
    """Impute medians and scale to zero mean and unit population variance. Constant and all-null columns become 0."""
    imputed = features.astype(float).fillna(features.median()).fillna(0)
    return (imputed - imputed.mean()) / imputed.std(ddof=0).where(
        imputed.nunique() > 1, 1
    )


def pairwise_distances(points: pd.DataFrame) -> pd.DataFrame:
    """Return the pairwise Euclidean distances between rows, with the diagonal set to infinity."""
    values = points.to_numpy()
    distances = np.stack([np.linalg.norm(values - row, axis=1) for row in values])
    np.fill_diagonal(distances, np.inf)
    return pd.DataFrame(distances, points.index, points.index)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
