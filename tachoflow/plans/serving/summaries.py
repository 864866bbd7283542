"""Rollups, fleet-wide summaries, rankings and gap filling for the gold metrics."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from tachoflow.functions.time import (
    DAY,
    HOUR,
    floor_time,
    period_index,
    shift_time,
    utc_day,
)
from tachoflow.operators.metrics import aggregate_by_window, combine_by_key
from tachoflow.operators.timeline import Timeline, lead_row
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.sources.tables import (
    SILVER_READINGS,
    STORED_SPEED,
    STORED_TEMP,
    read_stored_gold,
)


def gold_hour_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the 5-minute gold tables up to UTC hours and days per vehicle."""
    return roll_up_hourly_and_daily(read_stored_gold(spark, data_dir).values())


def roll_up_hourly_and_daily(gold: Iterable[DataFrame]) -> DataFrame:
    """Aggregate the three metrics by `grain`, vehicle and period.

    Average speed is weighted by reading count, using only windows where both values are non-null.
    """
    periods = [
        struct(
            lit(grain).alias("grain"),
            floor_time("window_start", duration).alias("period_start"),
        )
        for grain, duration in {"hour": HOUR, "day": DAY}.items()
    ]
    weight = when(col("avg_speed").isNotNull(), col("event_count"))
    return (
        combine_by_key(gold)
        .select("*", inline(array(*periods)))
        .groupBy("grain", "vehicle_id", "period_start")
        .agg(
            count("*").alias("window_count"),
            try_divide(F.sum(col("avg_speed") * weight), F.sum(weight)).alias(
                "avg_speed"
            ),
            F.max("max_engine_temp").alias("max_engine_temp"),
            F.sum("event_count").alias("event_count"),
        )
    )


def fleet_window_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fleet per 5-minute window: active, moving and hot vehicle counts, plus the gold metrics."""
    return aggregate_fleet_windows(SILVER_READINGS.read(spark, data_dir))


def aggregate_fleet_windows(
    silver_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row of fleet metrics per window, breaking ties for the hottest vehicle by lowest ID.

    Pre-aggregating by vehicle replaces three distinct counts with plain counts.
    """
    vehicle_aggregates = [
        bool_or("is_vehicle_moving").alias("moved"),
        bool_or("is_engine_hot").alias("ran_hot"),
        F.sum("speed_kmph").alias("speed_sum"),
        F.max("engine_temp_c").alias("peak_temp"),
        count("*").alias("readings"),
    ]
    return (
        aggregate_by_window(silver_df, vehicle_aggregates, rules.window)
        .groupBy("window_start", "window_end")
        .agg(
            count("*").alias("active_vehicles"),
            count_if("moved").alias("moving_vehicles"),
            count_if("ran_hot").alias("hot_vehicles"),
            (F.sum("speed_sum") / F.sum("readings")).alias("avg_speed"),
            F.max("peak_temp").alias("max_engine_temp"),
            F.sum("readings").alias("event_count"),
            F.min(struct(-col("peak_temp"), "vehicle_id"))["vehicle_id"].alias(
                "hottest_vehicle_id"
            ),
        )
    )


def hottest_vehicles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten vehicles with the most hot-engine windows each day, for maintenance."""
    return rank_hottest_vehicles(STORED_TEMP.read(spark, data_dir))


def rank_hottest_vehicles(
    temperatures_df: DataFrame, top_n: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the `top_n` vehicles per UTC day, ranked by hot window count, then peak temperature, then ID.

    Spark applies the rank limit within each task before the shuffle, so no task sorts a whole day.
    """
    daily_df = temperatures_df.groupBy(
        utc_day("window_start").alias("event_day"), "vehicle_id"
    ).agg(
        count_if(col("max_engine_temp") >= rules.hot_from).alias("hot_windows"),
        count("*").alias("all_windows"),
        F.max("max_engine_temp").alias("peak_temp"),
    )
    rank_window = Window.partitionBy("event_day").orderBy(
        desc("hot_windows"), desc("peak_temp"), "vehicle_id"
    )
    return (
        daily_df.where(col("hot_windows") > 0)
        .select(
            "event_day",
            row_number().over(rank_window).alias("place"),
            *daily_df.columns[1:]
        )
        .where(col("place") <= top_n)
    )


def gold_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to six windows in each vehicle's average speeds, for charts that need a regular time series."""
    return fill_short_gaps(STORED_SPEED.read(spark, data_dir))


def fill_short_gaps(
    speeds_df: DataFrame,
    max_missing: int = 6,
    interval: timedelta = DEFAULT_RULES.window,
) -> DataFrame:
    """Fill gaps of up to `max_missing` windows by linear interpolation, flagging the added rows with `is_filled`."""
    windows_apart = period_index("after.window_start", interval) - period_index(
        "window_start", interval
    )
    timeline = Timeline.by_vehicle(speeds_df, "window_start").look(
        after=lead_row("window_start", "avg_speed")
    )
    pairs_df = timeline.rows.withColumn("distance", windows_apart)
    speed = col("avg_speed")
    step = col("step")
    distance = col("distance")
    fill_count = when(distance.between(2, max_missing + 1), distance - 1).otherwise(0)
    interpolated = speed + (col("after.avg_speed") - speed) * step / distance
    return pairs_df.withColumn("step", explode(sequence(lit(0), fill_count))).select(
        "vehicle_id",
        shift_time("window_start", interval, step).alias("window_start"),
        shift_time("window_end", interval, step).alias("window_end"),
        when(step > 0, interpolated).otherwise(speed).alias("avg_speed"),
        (step > 0).alias("is_filled"),
    )
