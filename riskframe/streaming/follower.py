"""Incrementally update a stored table from a streaming file source."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.session import STATE_STORE_SETTINGS
from riskframe.sources.batch_tables import AppendTable, KeyedTable
from riskframe.sources.schemas import SCHEMAS
from riskframe.sources.storage import FileSystemClient, materialize

FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    table_name: str,
    input_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving in `input_dir` using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


@dataclass(frozen=True)
class StreamingTableUpdater:
    """Updates a table from a stream by calling `apply` with the name and rows of each micro-batch."""

    stream: DataFrame
    table: AppendTable | KeyedTable
    apply: Callable[[str, DataFrame], None]
    checkpoint: str

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the streaming query with optional trigger settings, e.g. `processingTime="1 minute"`.

        Batch IDs are scoped to the checkpoint. With a different checkpoint the IDs would restart and new batches
        would be skipped as already committed, so only the stream that created a table can resume writing to it.
        """
        stream_id = self._stream_id()
        if self._has_batches() and (
            stream_id is None or self._read(self._owner_file) not in (None, stream_id)
        ):
            raise RuntimeError(
                f"{self.table.folder.path} was written under another checkpoint than {self.checkpoint}. "
                "Restore that one, or follow the inbox into a new folder."
            )
        conf = self.stream.sparkSession.conf
        for key, value in STATE_STORE_SETTINGS.items():
            conf.set(key, conf.get(key, value))
        writer = self.stream.writeStream.foreachBatch(self._take_batch)
        writer = writer.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, then stop and return the table."""
        self.start(availableNow=True).awaitTermination()
        if not self._has_batches():
            self._apply_as_owner("empty", self._no_rows())
        return self.table.read()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the streaming state, so it must be fully evaluated exactly once, even
        # if it has already been committed to the table.
        materialized_df = materialize(batch_df)
        # Adaptive query execution is disabled in a stateful stream's session. Union the batch onto an empty
        # DataFrame from the main session so that its joins are planned using runtime statistics.
        self._apply_as_owner(
            f"batch-{batch_id}", self._no_rows().union(materialized_df)
        )

    def _apply_as_owner(self, batch_name: str, batch_df: DataFrame) -> None:
        if self._read(self._owner_file) is None:
            self.table.folder.files.create(self._owner_file, self._stream_id())
        self.apply(batch_name, batch_df)

    def _no_rows(self) -> DataFrame:
        return self.table.spark.createDataFrame([], self.stream.schema).limit(0)

    def _has_batches(self) -> bool:
        return any(self.table.folder.committed())

    @property
    def _owner_file(self) -> str:
        return f"{self.table.folder.path}/_STREAM_ID"

    def _stream_id(self) -> str | None:
        return json.loads(self._read(f"{self.checkpoint}/metadata") or "{}").get("id")

    def _read(self, path: str) -> str | None:
        fs = FileSystemClient(self.table.spark, path)
        return fs.read_text(path) if fs.exists(path) else None
