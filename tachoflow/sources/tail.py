"""Streaming reads of a growing append table with bounded file listing cost."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tachoflow.folder import PersistentOffset
from tachoflow.sinks.append import AppendTable


class SegmentTail:
    """Tracks the segments of an append table that a stream has not fully processed.

    Spark's file source lists its entire path on every micro-batch. To bound that cost, the path matches only
    segments from a saved offset onward, and the stream is stopped, caught up and restarted whenever a new segment
    begins. Each stream stores its own offset alongside its checkpoint; a new stream reads the whole table.
    """

    def __init__(self, table: AppendTable, checkpoint_dir: str):
        self.table = table
        self._first_segment = PersistentOffset(
            table.spark, f"{checkpoint_dir}/first_segment"
        )

    def stream(self) -> DataFrame:
        """Stream all segments from the saved offset onward, including future ones."""
        return self.table.stream(self._first_segment.read())

    def is_long(self) -> bool:
        """Return True if a newer segment exists, so catching up would advance the offset."""
        return max(self.table.segments(), default=0) > self._first_segment.read()

    def catch_up(
        self, start_query: Callable[[DataFrame], StreamingQuery]
    ) -> StreamingQuery:
        """Run a query that processes all available data and terminates, then advance the offset to the latest segment."""
        latest_segment = max(self.table.segments(), default=0)
        query = start_query(self.stream())
        query.awaitTermination()
        # A query that was stopped early reports no batch that listed new files, and must not advance the offset.
        if any(
            "latestOffset" in progress.durationMs for progress in query.recentProgress
        ):
            self._first_segment.move_to(latest_segment)
        return query

    def file_count(self) -> int:
        """Return the number of files the stream lists per micro-batch."""
        return len(
            self.table.folder.matches(
                f"{self.table.pattern(self._first_segment.read())}/*/*/*.parquet"
            )
        )

    def rows_since(self, timestamp: datetime) -> int:
        """Count rows written after `timestamp`, i.e. the backlog behind a micro-batch planned at that time."""
        loads = self.table.loads(self._first_segment.read())
        return (
            self.table.read(loads)
            .where(col("_metadata.file_modification_time") > timestamp)
            .count()
            if loads
            else 0
        )
