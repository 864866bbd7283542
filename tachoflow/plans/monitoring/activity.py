"""Streaming jobs that track live vehicle activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tachoflow.session import new_workspace
from tachoflow.sinks.gold import GoldTables
from tachoflow.sources.tables import SILVER_READINGS, read_parquet_dir
from tachoflow.streaming.latest_state import latest_state_table, start_latest_state
from tachoflow.streaming.runner import Runner
from tachoflow.streaming.windows import (
    SESSION_SCHEMA,
    start_sessions,
    start_sliding_windows,
)

SLIDING_LENGTH = timedelta(minutes=15)


def vehicle_latest_state_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a live table of each vehicle's latest reading, last known position and last known fuel level."""
    base_path = work_dir or new_workspace(spark, "latest-state")
    table = latest_state_table(spark, f"{base_path}/latest_state")
    start_latest_state(
        Runner(base_path), SILVER_READINGS.stream(spark, data_dir), table
    ).awaitTermination()
    return table.read()


def sliding_metrics_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the three gold metrics over 15-minute windows sliding every 5 minutes, including open windows."""
    base_path = work_dir or new_workspace(spark, "sliding")
    gold = GoldTables.combined(spark, f"{base_path}/gold", "vehicle_metrics_15min")
    silver = SILVER_READINGS.stream(spark, data_dir)
    start_sliding_windows(
        Runner(base_path), silver, gold, SLIDING_LENGTH
    ).awaitTermination()
    return gold.read()


def activity_sessions_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize vehicle activity and write each session once, after an inactivity gap closes it."""
    base_path = work_dir or new_workspace(spark, "sessions")
    output_path = f"{base_path}/sessions"
    start_sessions(
        Runner(base_path), SILVER_READINGS.stream(spark, data_dir), output_path
    ).awaitTermination()
    return read_parquet_dir(spark, output_path, SESSION_SCHEMA)
