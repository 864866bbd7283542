"""Per-batch streaming health metrics: input rows, duration and state size."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import LongType, StringType, TimestampType

from tachoflow.functions.time import parse_micros
from tachoflow.schemas import make_schema
from tachoflow.session import create_small_df
from tachoflow.streaming.arrivals import DedupState
from tachoflow.streaming.runner import batch_name

BATCH_HEALTH_SCHEMA = make_schema(
    stream_name=StringType(),
    batch_id=LongType(),
    started_at=TimestampType(),
    input_rows=LongType(),
    duration_ms=LongType(),
    backlog_rows=LongType(),
    state_rows=LongType(),
    state_bytes=LongType(),
    watermark=TimestampType(),
)


def get_watermark(progress: StreamingQueryProgress) -> int | None:
    """Return the batch's watermark in epoch microseconds, or None if the stream has not seen an event time yet."""
    watermark = progress.eventTime.get("watermark")
    return (parse_micros(watermark) or None) if watermark else None


def get_batch_planned_time(progress: StreamingQueryProgress) -> datetime:
    """Return when the batch finished planning its input, which may include files written after the batch started."""
    planning_ms = progress.durationMs["triggerExecution"] - progress.durationMs.get(
        "addBatch", 0
    )
    return datetime.fromisoformat(progress.timestamp) + timedelta(
        milliseconds=planning_ms
    )


class HealthLog:
    """Collects progress reports from running queries. Spark retains only the last 100, so poll frequently."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._last_batch: dict[str, int] = {}
        self._records: list[dict] = []
        self._own_states: dict[str, dict] = {}

    def note_memory(
        self, batch_key: str, state_before: DedupState, state_after: DedupState
    ) -> None:
        """Record a silver batch's watermark and deduplication state size, which Spark's progress reports omit."""
        self._own_states[batch_key] = {
            "watermark": state_before.watermark,
            "state_rows": state_after.rows,
            "state_bytes": state_after.bytes,
        }

    def poll(
        self, queries: Iterable[StreamingQuery], backlog_rows: int | None = None
    ) -> None:
        """Record the batches completed since the last poll, with the backlog size if the caller provides it."""
        for query in queries:
            self.note(query.recentProgress, backlog_rows)

    def note(
        self, reports: Iterable[StreamingQueryProgress], backlog_rows: int | None
    ) -> None:
        """Record each completed batch with the given backlog size, skipping batches that were already recorded."""
        for progress in reports:
            has_run = "addBatch" in progress.durationMs
            if has_run and progress.batchId > self._last_batch.get(
                str(progress.id), -1
            ):
                self._last_batch[str(progress.id)] = progress.batchId
                dedup_metrics = self._own_states.pop(
                    batch_name(progress.id, progress.batchId), {}
                )
                self._records.append(
                    _to_health_record(progress, backlog_rows) | dedup_metrics
                )

    def drain(self) -> DataFrame:
        """Return one row per batch recorded since the last call and clear the buffer."""
        records, self._records = self._records, []
        return create_small_df(self._spark, records, BATCH_HEALTH_SCHEMA)


def _to_health_record(
    progress: StreamingQueryProgress, backlog_rows: int | None
) -> dict:
    return {
        "stream_name": progress.name,
        "batch_id": progress.batchId,
        "started_at": datetime.fromisoformat(progress.timestamp),
        "input_rows": progress.numInputRows,
        "duration_ms": progress.durationMs["triggerExecution"],
        "backlog_rows": backlog_rows,
        "state_rows": sum(
            operator.numRowsTotal for operator in progress.stateOperators
        ),
        "state_bytes": sum(
            operator.memoryUsedBytes for operator in progress.stateOperators
        ),
        "watermark": get_watermark(progress),
    }
