"""Parquet tables written incrementally in named batches. Batch writes are atomic and idempotent."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.outputs import Version, VersionedFolder

_SNAPSHOT, _CHANGES = "snapshot", "changes"


class AppendTable:
    """An append-only table with one directory per batch. Append cost is independent of the number of batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)

    def append(self, batch_name: str, df: DataFrame) -> None:
        attempts = self.folder.attempts(batch_name)
        if not any(map(self.folder.is_committed, attempts)):
            with self.folder.new_version(batch_name, len(attempts) + 1) as path:
                df.write.parquet(path)

    def read(self) -> DataFrame:
        schema = self.spark.read.parquet(self.folder.latest()).schema
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in self.folder.committed())
        )


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus one delta per later batch.

    A batch writes only the rows it changes. After `max_changes` deltas, the next batch compacts the table into
    a new snapshot to keep reads cheap. Key comparisons are null-safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_changes: int = 16
    ):
        self.spark = spark
        self.key = list(key)
        self.max_changes = max_changes
        self.folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return any(self.folder.committed())

    def has_batch(self, batch_name: str) -> bool:
        return self.folder.has_label(
            f"{_SNAPSHOT}-{batch_name}", f"{_CHANGES}-{batch_name}"
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest_rows(self._layers())

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows matching `keys_df`, which contains some or all of the key columns."""
        return self._newest_rows(
            [_join_on_keys(layer, keys_df, "left_semi") for layer in self._layers()]
        )

    def upsert(self, batch_name: str, df: DataFrame) -> None:
        """Insert or replace the rows of `df`, whose keys must be unique."""
        if self.has_batch(batch_name):
            return
        num_layers = len(self._live_versions())
        if num_layers > self.max_changes:
            df = self._newest_rows([df, *self._layers()])
        version_type = _CHANGES if 0 < num_layers <= self.max_changes else _SNAPSHOT
        with self.folder.new_version(f"{version_type}-{batch_name}") as path:
            df.write.parquet(path)

    def add(self, batch_name: str, increments_df: DataFrame) -> None:
        """Add a batch's counts and sums (all non-key columns) to the stored totals."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in self.key
        ]
        if self.exists():
            increments_df = increments_df.unionByName(
                self.rows_for(increments_df.select(self.key))
            )
        self.upsert(batch_name, increments_df.groupBy(self.key).agg(*sum_exprs))

    def _live_versions(self) -> list[Version]:
        """Return committed versions, newest first, back to and including the latest snapshot."""
        versions = []
        for version in self.folder.committed():
            versions.append(version)
            if version.label.startswith(_SNAPSHOT):
                break
        return versions

    def _layers(self) -> list[DataFrame]:
        reader = self.spark.read.schema(
            self.spark.read.parquet(self.folder.latest()).schema
        )
        return [reader.parquet(version.path) for version in self._live_versions()]

    def _newest_rows(self, layers: Sequence[DataFrame]) -> DataFrame:
        *deltas, snapshot_df = layers
        if not deltas:
            return snapshot_df
        deltas_with_age = (
            layer.withColumn("_age", F.lit(age)) for age, layer in enumerate(deltas)
        )
        updates_df = (
            reduce(DataFrame.unionByName, deltas_with_age)
            .groupBy(self.key)
            .agg(F.min_by(F.struct(*snapshot_df.columns), "_age").alias("_row"))
            .select("_row.*")
        )
        return _join_on_keys(
            snapshot_df, updates_df.select(self.key), "left_anti"
        ).unionByName(updates_df)


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    aliased_keys_df = keys_df.toDF(*(f"_key_{name}" for name in keys_df.columns))
    return df.join(
        aliased_keys_df,
        [F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in keys_df.columns],
        how,
    )
