"""Alternative gold metric outputs, for consumers that cannot stream from an upserted table or need other windows."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    least,
    lit,
    session_window,
    timestamp_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from tachoflow.functions.time import (
    floor_time,
    to_interval_string,
    to_micros,
    shift_time,
)
from tachoflow.operators.metrics import build_aggregates
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.schemas import GOLD_ALL_SCHEMA, column_types, make_schema
from tachoflow.sinks.append import AppendTable
from tachoflow.sinks.gold import GoldTables
from tachoflow.streaming.lateness import aggregate_watermarked_windows
from tachoflow.streaming.runner import Runner

# Spark's initial watermark is the Unix epoch, and a session may span it. Event times are therefore shifted forward
# by 100,000 years before sessionization, and clamped to avoid timestamp overflow.
SESSION_TIME_OFFSET = timedelta(days=36_500_000)
MAX_SESSION_MICROS = 9 * 10**18 - to_micros(SESSION_TIME_OFFSET)

UPDATE_FEED_SCHEMA = make_schema(
    delivery_start=TimestampType(), **column_types(GOLD_ALL_SCHEMA)
)

SESSION_SCHEMA = make_schema(
    vehicle_id=StringType(),
    session_start=TimestampType(),
    session_end=TimestampType(),
    reading_count=LongType(),
    hot_count=LongType(),
    avg_speed=DoubleType(),
    max_speed=DoubleType(),
)


def start_update_feed(
    runner: Runner,
    silver_df: DataFrame,
    feed: AppendTable,
    delivery_interval: timedelta,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append the full updated row for every window changed by a micro-batch.

    `delivery_start` is the window's latest ingestion time, floored to `delivery_interval`.
    It is derived from the data, so replaying a batch produces the same rows.
    """
    aggregates = [
        F.max(floor_time("ingestion_time", delivery_interval)).alias("delivery_start"),
        *build_aggregates(),
    ]
    updates_df = aggregate_watermarked_windows(
        silver_df, aggregates, rules.lateness, rules.window
    )
    return runner.to_batches("gold_update_feed_stream", updates_df, feed.append)


def start_closed_windows(
    runner: Runner, silver_df: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Append each window once, when the watermark closes it. Open windows remain in checkpointed state."""
    windows_df = aggregate_watermarked_windows(
        silver_df, build_aggregates(), rules.lateness, rules.window
    )
    return runner.to_files("gold_closed_windows_stream", windows_df, path)


def start_sliding_windows(
    runner: Runner,
    silver_df: DataFrame,
    gold: GoldTables,
    window_duration: timedelta,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert metrics over sliding windows of `window_duration`, using the gold window size as the slide interval."""
    windows_df = aggregate_watermarked_windows(
        silver_df,
        build_aggregates(gold.metrics),
        rules.lateness,
        window_duration,
        slide=rules.window,
    )
    return runner.to_batches(
        "sliding_metrics_stream",
        windows_df,
        lambda batch_df, _batch_id: gold.merge(batch_df),
    )


def start_sessions(
    runner: Runner, silver_df: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Append each activity session once, when the watermark guarantees that no reading can extend it.

    A session ends `max_pause` after its last reading. Open sessions remain in checkpointed state.
    """
    shifted_event_time = shift_time(
        least("event_time", timestamp_micros(lit(MAX_SESSION_MICROS))),
        SESSION_TIME_OFFSET,
    )
    bounds = {
        f"session_{bound}": shift_time(f"session_window.{bound}", -SESSION_TIME_OFFSET)
        for bound in ("start", "end")
    }
    sessions_df = (
        silver_df.withColumn("event_time", shifted_event_time)
        .withWatermark("event_time", to_interval_string(rules.lateness))
        .groupBy(
            "vehicle_id",
            session_window("event_time", to_interval_string(rules.max_pause)),
        )
        .agg(
            count("*").alias("reading_count"),
            count_if("is_engine_hot").alias("hot_count"),
            avg("speed_kmph").alias("avg_speed"),
            F.max("speed_kmph").alias("max_speed"),
        )
        .withColumns(bounds)
    )
    return runner.to_files(
        "activity_sessions_stream", sessions_df.select(*SESSION_SCHEMA.names), path
    )
