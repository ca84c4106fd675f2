"""Intermediate tables for a single operator run, written to the cluster's shared storage."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.storage import new_scratch_path


class ScratchDirectory:
    """A temporary directory of Parquet tables that is deleted when the `with` block exits.

    Unlike checkpoints, these tables support column pruning and give the planner accurate size statistics. Like
    checkpoints, they truncate lineage and survive executor loss. Any derived DataFrame used after the block must be
    checkpointed first.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._numbers = count()

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, so that it is computed only once."""
        path = f"{self._folder}/{next(self._numbers)}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
