"""Replay of historical data, to observe how a streaming query handles it as it arrives incrementally."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when
from pyspark.sql.streaming import StreamingQuery

from tachoflow.folder import Folder
from tachoflow.functions.time import HALF_DAY, period_index
from tachoflow.sources.tables import stream_parquet_dir


class Replay:
    """Replays all rows of a table, unchanged, into an inbox directory in numbered batches (deliveries).

    The rows are staged in a single pass, partitioned by `delivery`. Each batch is delivered by renaming its
    partition directory, so a stream reading the inbox sees it atomically.
    """

    def __init__(self, df: DataFrame, batch_id_col: Column, path: str):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._waiting = Folder(self._spark, path) / "waiting"
        self.inbox = Folder(self._spark, path) / "inbox"
        df.withColumn("delivery", batch_id_col).write.partitionBy("delivery").parquet(
            self._waiting.path
        )
        self.inbox.create()

    @classmethod
    def by_half_day(cls, df: DataFrame, arrival_col: str, path: str) -> "Replay":
        """Create one batch per UTC half-day of `arrival_col`, numbered in half-days since the epoch."""
        return cls(df, period_index(arrival_col, HALF_DAY), path)

    @classmethod
    def in_two(cls, df: DataFrame, condition: Column, path: str) -> "Replay":
        """Create two batches: rows matching `condition` in batch 1, and all others in batch 2."""
        return cls(df, when(condition, 1).otherwise(2), path)

    def stream(self) -> DataFrame:
        """Read the inbox as a stream."""
        return stream_parquet_dir(self._spark, self.inbox.path, self._schema)

    def rows_waiting(self) -> dict[int, int]:
        """Return the row count of each pending batch."""
        pending_df = self._spark.read.schema(
            f"{self._schema.toDDL()}, delivery BIGINT"
        ).parquet(self._waiting.path)
        return dict(pending_df.groupBy("delivery").count().collect())

    def deliveries(self) -> Iterator[int]:
        """Move pending batches to the inbox in ascending order, yielding each batch ID after its move."""
        for batch_id in sorted(map(int, self._waiting.partition_values("delivery"))):
            partition_name = f"delivery={batch_id}"
            (self._waiting / partition_name).move_to(self.inbox / partition_name)
            yield batch_id

    def feed(self, queries: Sequence[StreamingQuery]) -> None:
        """Deliver all batches, waiting for the running `queries` (ordered upstream to downstream) to process each."""
        for _ in self.deliveries():
            for query in queries:
                query.processAllAvailable()
