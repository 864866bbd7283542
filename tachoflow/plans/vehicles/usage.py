"""Vehicle usage and driving metrics based on the intervals between consecutive readings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, least, lit, struct, when

from tachoflow.functions.time import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    seconds_between,
    shift_time,
    utc_day,
)
from tachoflow.operators.timeline import Timeline, lead_row, lag_row
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.session import new_workspace
from tachoflow.sinks.snapshot import SnapshotTable
from tachoflow.sources.tables import SILVER_READINGS


def vehicle_daily_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a daily fact table of each vehicle's active time, moving time, hot-engine time and distance driven.

    Each run overwrites only the days present in the input and leaves other days unchanged.
    """
    base_dir = work_dir or new_workspace(spark, "daily")
    daily_df = vehicle_days(SILVER_READINGS.read(spark, data_dir))
    table = SnapshotTable(
        spark, f"{base_dir}/vehicle_days", daily_df.schema, by="event_day"
    )
    table.replace_periods(daily_df)
    return table.read()


def vehicle_days(silver_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate usage metrics by vehicle and UTC day.

    A reading's duration is the time to the next reading, or 0 if there is none within `rules.max_pause`.
    The full duration is attributed to the reading's day, even if it crosses midnight.
    """
    gap_micros = micros_between("event_time", "next_time")
    duration_micros = when(
        gap_micros <= to_micros(rules.max_pause), gap_micros
    ).otherwise(0)

    def sum_seconds_where(condition: Column) -> Column:
        return F.sum(when(condition, duration_micros).otherwise(0)) / to_micros(SECOND)

    return (
        _with_next_time(silver_df)
        .groupBy("vehicle_id", utc_day("event_time").alias("event_day"))
        .agg(
            count("*").alias("reading_count"),
            F.max("speed_kmph").alias("max_speed"),
            F.max("engine_temp_c").alias("max_engine_temp"),
            sum_seconds_where(lit(True)).alias("active_sec"),
            sum_seconds_where(col("is_vehicle_moving")).alias("moving_sec"),
            sum_seconds_where(col("is_engine_hot")).alias("hot_sec"),
            (F.sum(col("speed_kmph") * duration_micros) / to_micros(HOUR)).alias(
                "distance_km"
            ),
        )
    )


def time_weighted_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average speed per 5-minute window to avoid bias from irregular sampling."""
    return compute_time_weighted_speeds(SILVER_READINGS.read(spark, data_dir))


def compute_time_weighted_speeds(
    silver_df: DataFrame, max_hold: timedelta = MINUTE, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the seconds covered by readings and the time-weighted average speed per vehicle and window.

    Each speed is carried forward until the next reading, for at most `max_hold`. An interval that crosses a
    window boundary is split, so a window can have coverage without containing a reading.
    """
    if max_hold > rules.window:
        raise ValueError("a speed cannot hold for longer than one window")
    hold_end = least("next_time", shift_time("event_time", max_hold))
    window_start = floor_time("event_time", rules.window)
    window_end = shift_time(window_start, rules.window)
    micros_in_window = micros_between("event_time", least(hold_end, window_end))
    segments = [
        struct(window_start.alias("window_start"), micros_in_window.alias("held")),
        struct(
            window_end.alias("window_start"),
            micros_between(window_end, hold_end).alias("held"),
        ),
    ]
    return (
        _with_next_time(silver_df)
        .select("vehicle_id", "speed_kmph", inline(array(*segments)))
        .where(col("held") > 0)
        .groupBy(
            "vehicle_id",
            "window_start",
            shift_time("window_start", rules.window).alias("window_end"),
        )
        .agg(
            (F.sum("held") / to_micros(SECOND)).alias("covered_sec"),
            (F.sum(col("speed_kmph") * col("held")) / F.sum("held")).alias(
                "weighted_speed"
            ),
        )
    )


def harsh_speed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List harsh braking and acceleration between consecutive readings of a vehicle."""
    return detect_harsh_changes(SILVER_READINGS.read(spark, data_dir))


def detect_harsh_changes(
    silver_df: DataFrame,
    min_kmph_per_sec: float = 8,
    min_gap_sec: float = 1,
    max_gap_sec: float = 10,
) -> DataFrame:
    """Return one row per reading whose speed changed at `min_kmph_per_sec` or faster since the previous reading.

    Pairs less than `min_gap_sec` apart are dominated by noise, and pairs more than `max_gap_sec` apart
    are too coarse to show what happened in between, so both are skipped.
    """
    pairs_df = (
        Timeline.by_vehicle(silver_df)
        .look(before=lag_row("event_time", "speed_kmph"))
        .rows
    )
    gap_sec = seconds_between("before.event_time", "event_time")
    previous_speed = col("before.speed_kmph")
    acceleration = when(
        gap_sec.between(min_gap_sec, max_gap_sec),
        (col("speed_kmph") - previous_speed) / gap_sec,
    )
    return pairs_df.where(F.abs(acceleration) >= min_kmph_per_sec).select(
        "vehicle_id",
        "event_time",
        when(acceleration < 0, "braking").otherwise("acceleration").alias("kind"),
        previous_speed.alias("previous_speed"),
        "speed_kmph",
        acceleration.alias("kmph_per_sec"),
    )


def _with_next_time(silver_df: DataFrame) -> DataFrame:
    readings_df = Timeline.by_vehicle(silver_df).look(after=lead_row("event_time")).rows
    return readings_df.withColumn("next_time", col("after.event_time"))
