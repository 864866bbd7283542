"""Collect per-batch metrics from a long-running gold stream."""

import time
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampType

from tachoflow.functions.time import HOUR, to_micros, period_label, period_index
from tachoflow.schemas import SILVER_SCHEMA, make_schema
from tachoflow.session import create_small_df, new_workspace, scoped_settings
from tachoflow.sinks.append import AppendTable
from tachoflow.sinks.gold import GoldTables
from tachoflow.sources.tables import SILVER_READINGS
from tachoflow.sources.tail import SegmentTail
from tachoflow.streaming.layers import MERGED, gold_stream_name, start_gold
from tachoflow.streaming.runner import AS_SOON_AS_POSSIBLE, Runner, running

DELIVERIES_PER_SEGMENT = 12
# Every state store commits on every batch, so use only one per this many rows of the largest delivery.
ROWS_PER_STATE_STORE = 100_000

ROW_COUNT_COLUMNS = [
    "read_rows",
    "merged_windows",
    "merged_readings",
    "open_windows",
    "written_rows",
]
COST_COLUMNS = ["duration_ms", "listed_files", "read_files", "written_files"]
DELIVERY_LOG_SCHEMA = make_schema(
    delivery_start=TimestampType(),
    **dict.fromkeys(ROW_COUNT_COLUMNS + COST_COLUMNS, LongType()),
)


def gold_steady_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly silver appends into gold and count the rows processed for each delivery.

    The counts scale with the size of the delivery, not with the accumulated history.
    """
    log = feed_hourly(
        SILVER_READINGS.read(spark, data_dir), new_workspace(spark, "steady-feed")
    )
    return log.select("delivery_start", *ROW_COUNT_COLUMNS)


def feed_hourly(
    readings: DataFrame, base_dir: str, segment_deliveries: int = DELIVERIES_PER_SEGMENT
) -> DataFrame:
    """Append the readings to a new silver table by ingestion hour, merging each hour into gold before the next.

    The stream uses a single checkpoint and restarts at each new segment, as in `Pipeline.run_forever`. Row counts,
    duration and file counts per delivery are written to `<base_dir>/deliveries` and returned.
    """
    spark = readings.sparkSession
    silver = AppendTable(
        spark, f"{base_dir}/silver", SILVER_SCHEMA, "ingestion_time", segment_deliveries
    )
    gold = GoldTables.combined(spark, f"{base_dir}/gold", "vehicle_metrics_5min")
    tail = SegmentTail(silver, Runner(base_dir).checkpoint(gold_stream_name(gold)))
    (table,), write_metrics = gold.tables.values(), {}

    def record_write_metrics(periods: set[str]) -> None:
        rewritten = table.read(periods)
        write_metrics.update(
            written_rows=rewritten.count(), written_files=len(rewritten.inputFiles())
        )

    merge_metrics = [
        count("*").alias("merged_windows"),
        zeroifnull(F.sum("event_count")).alias("merged_readings"),
    ]
    start = partial(
        start_gold, gold=gold, after_merge=record_write_metrics, observed=merge_metrics
    )
    deliveries = _deliver_hourly(readings, silver)
    records = []
    conf = {"spark.sql.shuffle.partitions": str(_choose_state_partitions(readings))}
    while True:
        with scoped_settings(spark, conf), running(
            start(Runner(base_dir, AS_SOON_AS_POSSIBLE), tail.stream())
        ) as query:
            for delivery in deliveries:
                records.append(
                    delivery
                    | _await_delivery(query)
                    | write_metrics
                    | {"listed_files": tail.file_count()}
                )
                write_metrics.clear()
                if tail.is_long():
                    break
        if not tail.is_long():
            break
        tail.catch_up(partial(start, Runner(base_dir)))

    log = AppendTable(spark, f"{base_dir}/deliveries", DELIVERY_LOG_SCHEMA)
    log.append(
        create_small_df(spark, records, DELIVERY_LOG_SCHEMA).fillna(0).coalesce(1)
    )
    return log.read()


def _choose_state_partitions(readings: DataFrame) -> int:
    hourly_counts = readings.groupBy(period_index("ingestion_time", HOUR)).count()
    target_partitions = (
        hourly_counts.agg(zeroifnull(F.max("count"))).first()[0] // ROWS_PER_STATE_STORE
        + 1
    )
    return min(
        target_partitions,
        int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _deliver_hourly(readings: DataFrame, silver: AppendTable) -> Iterator[dict]:
    """Write all hourly partitions to a staging directory in one pass, then append them one at a time."""
    staging_dir = silver.folder.fresh("_waiting-")
    columns = {
        "hour": period_index("ingestion_time", HOUR),
        "day": period_label("ingestion_time"),
    }
    readings.withColumns(columns).hint("rebalance", "hour").write.partitionBy(
        *columns
    ).parquet(staging_dir.path)
    for hour in sorted(map(int, staging_dir.partition_values("hour"))):
        hour_dir = staging_dir / f"hour={hour}"
        file_count = len(hour_dir.matches("day=*/*.parquet"))
        silver.adopt(hour_dir)
        yield {"delivery_start": hour * to_micros(HOUR), "read_files": file_count}
    staging_dir.discard()


def _await_delivery(query: StreamingQuery) -> dict:
    """Wait for the delivery's batch and the follow-up batch that evicts closed windows, then return their metrics."""
    start_time = time.monotonic()
    query.processAllAvailable()
    batches = [
        progress
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    ]
    last_data_batch = next(
        progress for progress in reversed(batches) if progress.numInputRows
    )
    return {
        "read_rows": last_data_batch.numInputRows,
        **last_data_batch.observedMetrics[MERGED].asDict(),
        "open_windows": batches[-1].stateOperators[0].numRowsTotal,
        "duration_ms": round(1000 * (time.monotonic() - start_time)),
    }
