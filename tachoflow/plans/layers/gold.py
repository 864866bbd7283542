"""Streaming jobs that aggregate silver into the gold tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tachoflow.operators.metrics import (
    AVG_SPEED,
    EVENT_COUNT,
    MAX_ENGINE_TEMP,
    METRICS,
    Metric,
)
from tachoflow.schemas import GOLD_ALL_SCHEMA
from tachoflow.session import new_workspace
from tachoflow.sinks.gold import GoldTables
from tachoflow.sources.tables import SILVER_READINGS, STORED_GOLD
from tachoflow.streaming.layers import start_gold
from tachoflow.streaming.runner import Runner
from tachoflow.streaming.windows import start_closed_windows


def gold_avg_speed_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the average speed per vehicle and 5-minute window from the silver stream."""
    return _update_stored_gold(spark, data_dir, work_dir, [AVG_SPEED])


def gold_max_engine_temp_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the maximum engine temperature per vehicle and 5-minute window from the silver stream."""
    return _update_stored_gold(spark, data_dir, work_dir, [MAX_ENGINE_TEMP])


def gold_event_count_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the reading count per vehicle and 5-minute window from the silver stream."""
    return _update_stored_gold(spark, data_dir, work_dir, [EVENT_COUNT])


def gold_all_metrics_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update all three gold tables in a single pass over silver and return their metrics in one DataFrame."""
    return _update_stored_gold(spark, data_dir, work_dir, METRICS)


def gold_closed_windows_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each window's metrics once, after they are final, for append-only consumers."""
    base_dir = work_dir or new_workspace(spark, "closed-windows")
    table_path = f"{base_dir}/closed_windows"
    start_closed_windows(
        Runner(base_dir), SILVER_READINGS.stream(spark, data_dir), table_path
    ).awaitTermination()
    return spark.read.schema(GOLD_ALL_SCHEMA).parquet(table_path)


def _update_stored_gold(
    spark: SparkSession, data_dir: str, work_dir: str | None, metrics: Sequence[Metric]
) -> DataFrame:
    """Upsert aggregates from the silver stream into gold tables initialized as copies of the stored ones.

    A window with readings overwrites the stored value rather than being combined with it. Other rows are unchanged.
    """
    base_dir = work_dir or new_workspace(spark, "gold")
    gold = GoldTables.per_metric(spark, f"{base_dir}/gold", metrics)
    gold.start_from(
        {
            metric.column: STORED_GOLD[metric.column].read(spark, data_dir)
            for metric in metrics
        }
    )
    start_gold(
        Runner(base_dir), SILVER_READINGS.stream(spark, data_dir), gold
    ).awaitTermination()
    return gold.read()
