"""Streaming deduplication of readings, with state bounded by the watermark.

Spark's `dropDuplicates` keeps whichever duplicate a task sees first, and adds every key in a backlog to state only to
evict it one batch later. Here each micro-batch selects which duplicates to keep, and a small state table stores only
the keys the watermark has not passed. Duplicates of evicted keys are dropped as late data.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    timestamp_micros,
    unix_millis,
    zeroifnull,
)

from tachoflow.functions.time import to_micros
from tachoflow.operators.curate import deduplicate_readings, dedup_order
from tachoflow.operators.skew import get_broadcast_threshold, estimate_row_bytes
from tachoflow.schemas import READING_KEY_BY_TIME, SILVER_SCHEMA, make_schema
from tachoflow.sinks.snapshot import SnapshotTable

DEDUP_KEY_SCHEMA = make_schema(
    **{name: SILVER_SCHEMA[name].dataType for name in READING_KEY_BY_TIME}
)


@dataclass(frozen=True)
class DedupState:
    """The watermark in epoch microseconds (None before the first reading) and the size of the retained state."""

    watermark: int | None
    rows: int
    bytes: int


# Called with the batch name and the state before and after the batch.
DedupStateListener = Callable[[str, DedupState, DedupState], object]


class DedupStateStore:
    """Stores recent reading keys. The watermark is the max event time, truncated to milliseconds, minus `lateness`."""

    def __init__(self, spark: SparkSession, path: str, lateness: timedelta):
        self._recent = SnapshotTable(
            spark, path, DEDUP_KEY_SCHEMA, retention=timedelta(0)
        )
        self._lateness = lateness
        self.memory = (
            self._measure() if self._recent.locations() else DedupState(None, 0, 0)
        )

    def new_readings(
        self, readings_df: DataFrame, arrival_col: str = "ingestion_time"
    ) -> DataFrame:
        """Drop late and previously seen readings, then deduplicate the rest, keeping the earliest by `arrival_col`."""
        if self.memory.watermark is None:
            return deduplicate_readings(readings_df, dedup_order(arrival_col))
        on_time_df = readings_df.where(
            col("event_time") > timestamp_micros(lit(self.memory.watermark))
        )
        seen_keys_df = self._recent.read()
        if self.memory.bytes <= get_broadcast_threshold(seen_keys_df.sparkSession):
            seen_keys_df = broadcast(seen_keys_df)
        return deduplicate_readings(
            on_time_df.join(seen_keys_df, READING_KEY_BY_TIME, "anti"),
            dedup_order(arrival_col),
        )

    def remember(self, written_df: DataFrame) -> None:
        """Add the keys of written readings to state and evict those older than the new watermark. Idempotent."""
        self.start_over(
            self._recent.read().unionByName(written_df.select(*DEDUP_KEY_SCHEMA.names))
        )

    def start_over(self, written_df: DataFrame) -> None:
        """Rebuild the state from `written_df`, keeping only keys at or after its watermark."""
        watermark = written_df.select(timestamp_micros(self._watermark())).scalar()
        self._recent.overwrite(
            written_df.select(*DEDUP_KEY_SCHEMA.names)
            .where(col("event_time") >= watermark)
            .distinct()
        )
        self.memory = self._measure()

    def _watermark(self) -> Column:
        return unix_millis(F.max("event_time")) * 1000 - to_micros(self._lateness)

    def _measure(self) -> DedupState:
        keys_df = self._recent.read()
        return DedupState(
            *keys_df.agg(
                self._watermark(),
                count("*"),
                zeroifnull(F.sum(estimate_row_bytes(keys_df))),
            ).first()
        )
