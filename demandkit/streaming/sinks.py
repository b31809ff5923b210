"""Streaming sinks that update tables without losing or duplicating rows across restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from demandkit.operators.frames import empty_table
from demandkit.session import ROCKSDB_STATE_SETTINGS, temporary_settings
from demandkit.sources.files import Folder
from demandkit.sources.versions import KeyedTable


@dataclass(frozen=True)
class Destination:
    """The table and checkpoint directory of a streaming job, and its trigger interval.

    If ``every`` is set, e.g. to ``"5 minutes"``, the job runs until stopped. Otherwise it processes the available data
    and exits. In both cases, restarting with the same directory resumes from the checkpoint.
    """

    folder: str
    every: str | None = None

    def table(self, name: str) -> str:
        """Return the path of the output table ``name``."""
        return f"{self.folder}/{name}"

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a query using the checkpoint location for the table ``name``."""
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        ).start()


@dataclass(frozen=True)
class LiveTable:
    """A handle to running streaming queries. Call ``read`` at any time to read their output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for all queries to terminate and return the table. If one fails, stop the others."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries."""
        for query in self.queries:
            query.stop()


def append_rows(stream_df: DataFrame, destination: Destination, name: str) -> LiveTable:
    """Append a stream to the table ``{name}.parquet``. Spark's file sink provides exactly-once semantics."""
    spark = stream_df.sparkSession
    path = destination.table(f"{name}.parquet")
    query = destination.start(
        stream_df.writeStream.format("parquet").option("path", path), name
    )

    def read() -> DataFrame:
        if not any(Folder(spark, path).names()):
            return empty_table(spark, stream_df.schema.toDDL())
        return spark.read.schema(stream_df.schema).parquet(path)

    return LiveTable([query], read)


def upsert_rows(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    destination: Destination,
    name: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveTable:
    """Upsert a streaming aggregate into the table ``name``, writing only the rows updated in each micro-batch.

    ``transform`` maps updated groups to output rows and can delete a key by setting ``KeyedTable.LIVE`` to false.
    Rows hold totals rather than deltas, so replaying a batch after a failure is idempotent. Corrections can arrive at
    any time, so state never expires; RocksDB is used if the session is configured with the in-memory state store.
    """
    spark = aggregate_df.sparkSession
    table = KeyedTable(spark, destination.table(name))
    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(transform(batch_df), keys)
    )

    def read() -> DataFrame:
        if table.exists():
            return table.read()
        return transform(empty_table(spark, aggregate_df.schema.toDDL())).drop(
            KeyedTable.LIVE
        )

    uses_in_memory_store = spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    ).endswith("HDFSBackedStateStoreProvider")
    with temporary_settings(
        spark, ROCKSDB_STATE_SETTINGS if uses_in_memory_store else {}
    ):
        return LiveTable([destination.start(writer, name)], read)
