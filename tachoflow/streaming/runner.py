"""Shared helpers for starting and stopping streaming queries."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tachoflow.functions.time import to_interval_string
from tachoflow.session import PARQUET_SETTINGS, is_local_mode, scoped_settings

# Called with a micro-batch and a unique batch key that repeats only when the same batch is replayed.
BatchWriter = Callable[[DataFrame, str], object]

AS_SOON_AS_POSSIBLE = timedelta(0)

# A no-data micro-batch applies the updated watermark. Window finalization and late-data handling depend on it.
REQUIRED_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}

STREAM_SETTINGS = {
    **PARQUET_SETTINGS,
    # Merge sessions before the shuffle to avoid sending all rows of a hot key to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# A backlog loads all its keys into state at once. RocksDB keeps state on disk and uploads only the changelog.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_SETTINGS = {
    # On a local disk the default file manager spawns several processes per checkpoint file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # The local file system already writes its own checksums.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    # With a class loader per stream, every stream would recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# A query copies the session config when it starts, so queries must not start concurrently.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Runner:
    """Starts named streaming queries, each with its own checkpoint under `<base>/checkpoints`.

    Attributes:
        every: the processing-time trigger interval for queries that run until stopped. If None, a query
            processes the available data and terminates, and its next run resumes from the checkpoint.
    """

    base: str
    every: timedelta | None = None

    def checkpoint(self, query_name: str) -> str:
        """Return the checkpoint location for the named query."""
        return f"{self.base}/checkpoints/{query_name}"

    def to_files(self, query_name: str, df: DataFrame, path: str) -> StreamingQuery:
        """Append finalized rows to a Parquet directory using Spark's exactly-once file sink."""
        writer = (
            df.writeStream.outputMode("append").format("parquet").option("path", path)
        )
        return self._start(query_name, df.sparkSession, writer)

    def to_batches(
        self,
        query_name: str,
        df: DataFrame,
        write_batch: BatchWriter,
        mode: str = "update",
    ) -> StreamingQuery:
        """Call `write_batch` on each micro-batch. It must be idempotent: the last batch is replayed after a failure."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            # Stateful queries disable adaptive query execution; re-enable it for the work inside foreachBatch.
            with scoped_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                write_batch(batch_df, batch_name(query_id, batch_id))

        return self._start(
            query_name,
            df.sparkSession,
            df.writeStream.outputMode(mode).foreachBatch(process_batch),
        )

    def _start(
        self, query_name: str, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": to_interval_string(self.every)}
        )
        with _START_LOCK, scoped_settings(
            spark, _stream_settings(spark) | REQUIRED_SETTINGS
        ):
            return (
                writer.queryName(query_name)
                .option("checkpointLocation", self.checkpoint(query_name))
                .trigger(**trigger)
                .start()
            )


def batch_name(query_id: object, batch_id: int) -> str:
    """Return the unique key under which a batch is written."""
    return f"{query_id}-{batch_id:010d}"


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the recommended streaming settings, excluding any already set on the session."""
    if is_local_mode(spark):
        # The default of 200 shuffle partitions creates far more state stores than one machine has cores.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        recommended = STREAM_SETTINGS | LOCAL_SETTINGS | shuffle_settings
    else:
        recommended = STREAM_SETTINGS | CLUSTER_SETTINGS
    return {
        key: value
        for key, value in recommended.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the query and stop it when the context exits, even on error."""
    try:
        yield query
    finally:
        query.stop()
