"""Catalog of the lender's Parquet tables, resolved by name within a data directory."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import map_concurrently
from riskframe.sources.outputs import VersionedFolder
from riskframe.sources.schemas import SCHEMAS
from riskframe.sources.storage import FileSystemClient

APPLICANT_ID = "sk_id_curr"
CLIENT_ID = "id_client"
REQUEST_ID = "request_id"
TARGET = "target"

# Identifier and label columns, which must never be used as features.
NON_FEATURE_COLUMNS = ("side", APPLICANT_ID, TARGET)

# Training applications are labelled; test applications are new and still awaiting a decision.
APPLICATION_TABLES = {"train": "application_train", "test": "application_test"}
CREDIT_TABLES = (
    *APPLICATION_TABLES.values(),
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)
SOURCE_TABLES = (*CREDIT_TABLES, "column_descriptions")

# Target compressed input size per task for CPU-bound jobs that process every value.
_BYTES_PER_CPU_BOUND_TASK = 256 * 1024
_BYTES_PER_ROW_GROUP = 128 * 1024 * 1024


class Catalog:
    """Reads tables from `<data_dir>/<name>.parquet` (a file or directory) or from versioned ingestion output."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._files = FileSystemClient(spark, self.data_dir)

    def path(self, name: str) -> str:
        unversioned_path = f"{self.data_dir}/{name}.parquet"
        if self._files.exists(unversioned_path):
            return unversioned_path
        ingested_versions = VersionedFolder(
            self.spark, f"{self.data_dir}/{name}"
        ).committed()
        return next((version.path for version in ingested_versions), unversioned_path)

    def table(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table.

        A Parquet row group is not splittable, so a table smaller than one is scanned by a single task. CPU-bound
        jobs can set `spread` to repartition such a table across cores. Larger tables are never repartitioned.
        """
        df = self.spark.read.parquet(self.path(name))
        if not spread:
            return df
        size = self._files.size(self.path(name))
        num_partitions = min(
            math.ceil(size / _BYTES_PER_CPU_BOUND_TASK),
            self.spark.sparkContext.defaultParallelism,
        )
        return (
            df.repartition(num_partitions)
            if num_partitions > 1 and size < _BYTES_PER_ROW_GROUP
            else df
        )

    def tables(
        self, names: Iterable[str], spread: bool = False
    ) -> dict[str, DataFrame]:
        """Read several tables concurrently and return them keyed by name."""
        names = list(names)
        return dict(
            zip(names, map_concurrently(lambda name: self.table(name, spread), names))
        )

    def train(self, spread: bool = False) -> DataFrame:
        """Read the labelled training applications."""
        return self.table(APPLICATION_TABLES["train"], spread)

    def sides(self, spread: bool = False) -> dict[str, DataFrame]:
        """Return both application tables, keyed by split ('train' and 'test')."""
        return dict(
            zip(
                APPLICATION_TABLES,
                self.tables(APPLICATION_TABLES.values(), spread).values(),
            )
        )

    def applicants(self, spread: bool = False) -> DataFrame:
        """Union both application tables, adding a leading `side` column. Test rows have a null target."""
        return union_train_test(**self.sides(spread))

    def requests(self) -> DataFrame:
        """Read the scoring request log, including retries. Timestamps are UTC regardless of the session time zone."""
        return self.spark.read.schema(SCHEMAS["score_requests"]).parquet(
            self.path("score_requests")
        )

    def verify(self, names: Iterable[str]) -> None:
        """Validate that the tables exist with their declared columns and types, raising all errors together."""
        names = list(names)
        existing_names = [name for name in names if self._files.exists(self.path(name))]
        errors = [
            f"{self.path(name)} does not exist"
            for name in names
            if name not in existing_names
        ]
        for name, df in self.tables(existing_names).items():
            actual_types = {field.name: field.dataType for field in df.schema}
            errors += [
                f"{name} lacks {field.simpleString()}"
                for field in SCHEMAS[name]
                if actual_types.get(field.name) != field.dataType
            ]
        if errors:
            raise ValueError("Unusable input: " + "; ".join(errors))


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test applicants. Any column mismatch other than the target is an error."""
    labelled_df = train.select(F.lit("train").alias("side"), "*")
    return labelled_df.unionByName(
        test.withColumns({"side": F.lit("test"), TARGET: F.lit(None).cast("int")})
    )
