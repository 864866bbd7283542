"""Event-time watermarking and the stateful operations that depend on it.

Spark's watermark starts at the epoch, so it would drop a reading timestamped at or before the epoch (e.g. from
an unset clock) even before seeing a newer one. These helpers watermark such timestamps as if they were
just after the epoch, so they only count as late once the watermark has advanced.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, timestamp_millis

from tachoflow.functions.time import to_interval_string, period_index, shift_time
from tachoflow.operators.metrics import aggregate_by_window


def watched(time_col: str) -> Column:
    """Clamp a timestamp column to at least 1 ms after the epoch, for use as a watermark column."""
    return greatest(time_col, timestamp_millis(lit(1)))


def aggregate_watermarked_windows(
    readings: DataFrame,
    aggregates: Sequence[Column],
    watermark_delay: timedelta,
    window_duration: timedelta,
    slide: timedelta | None = None,
) -> DataFrame:
    """Apply `aggregate_by_window` to a stream. A window is closed and evicted once the watermark passes its end."""
    step = slide or window_duration
    shift_steps = col("lift")
    shifted = (
        readings.withColumn("lift", greatest(-period_index("event_time", step), lit(0)))
        .withColumn("event_time", shift_time("event_time", step, shift_steps))
        .withWatermark("event_time", to_interval_string(watermark_delay))
    )
    windows = aggregate_by_window(
        shifted, aggregates, window_duration, slide, keys=["vehicle_id", "lift"]
    )
    bounds = {
        bound: shift_time(bound, step, -shift_steps)
        for bound in ("window_start", "window_end")
    }
    return windows.withColumns(bounds).drop("lift")
