from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.reshape import create_metadata_df
from riskframe.session import build_session
from riskframe.sources.outputs import Outputs
from tests.rough_tables import write_dirty_tables
from tests.support import tables_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable coalescing so that small shuffles keep eight partitions and groups span tasks, as on a cluster."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that joins are planned as for large tables."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: create_metadata_df(spark, rows, schema)


@pytest.fixture(scope="session")
def from_pandas(spark: SparkSession) -> Callable[[pd.DataFrame], DataFrame]:
    """Return a function that converts a pandas DataFrame to Spark, mapping NaN to null."""
    return lambda pdf: spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    )


@pytest.fixture
def outputs(spark: SparkSession, tmp_path: Path) -> Outputs:
    return Outputs(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the smallest dataset with enough loan defaults to train a model."""
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory: pytest.TempPathFactory, tiny_dir: str) -> str:
    return write_dirty_tables(tiny_dir, tmp_path_factory.mktemp("rough"))
