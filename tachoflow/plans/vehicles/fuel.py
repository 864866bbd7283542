"""Fuel level analytics: jump detection, smoothing and consumption per trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from tachoflow.functions.time import HOUR, to_micros, micros_between
from tachoflow.functions.validity import has_valid_fuel_level
from tachoflow.operators.recurrence import solve_recurrence
from tachoflow.operators.timeline import Timeline, lag_row, lag_row_where, with_sessions
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.schemas import READING_KEY
from tachoflow.sources.tables import SILVER_READINGS

# Minimum change between two readings, in percentage points, that sloshing or consumption cannot explain.
FUEL_JUMP_PCT = 10


def fuel_level_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect refuelling and sudden fuel loss from jumps in the fuel level."""
    return level_jumps(SILVER_READINGS.read(spark, data_dir))


def level_jumps(silver_df: DataFrame, jump_pct: float = FUEL_JUMP_PCT) -> DataFrame:
    """Return one row per `refuel` or `loss` between consecutive valid fuel levels, regardless of the time gap."""
    change = col("change_pct")
    return (
        _with_level_changes(silver_df)
        .rows.where(F.abs(change) >= jump_pct)
        .select(
            *READING_KEY,
            col("before.event_time").alias("previous_time"),
            when(change > 0, "refuel").otherwise("loss").alias("kind"),
            col("before.fuel_level_pct").alias("level_before"),
            col("fuel_level_pct").alias("level_after"),
            change,
        )
    )


def fuel_level_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each vehicle's noisy fuel level while preserving refuelling jumps."""
    return smooth_fuel_levels(SILVER_READINGS.read(spark, data_dir))


def smooth_fuel_levels(
    silver_df: DataFrame, alpha: float = 0.2, jump_pct: float = FUEL_JUMP_PCT
) -> DataFrame:
    """Return each valid fuel level with its exponential moving average, where `alpha` weights the latest level.

    The average resets (`is_reset`) at a vehicle's first valid level and at every jump.
    """
    level = col("fuel_level_pct")
    is_reset = col("is_reset")
    should_reset = coalesce(F.abs("change_pct") >= jump_pct, lit(True))
    timeline = (
        _with_level_changes(silver_df)
        .with_columns(is_reset=should_reset)
        .select("fuel_level_pct", "is_reset")
    )
    return solve_recurrence(
        timeline,
        "smoothed_pct",
        decay=when(is_reset, 0.0).otherwise(1 - alpha),
        drive=when(is_reset, level).otherwise(alpha * level),
    )


def trip_fuel_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fuel use per trip and per 100 km as a percentage of the tank, excluding refuelling and theft."""
    return compute_fuel_per_trip(SILVER_READINGS.read(spark, data_dir))


def compute_fuel_per_trip(
    silver_df: DataFrame, jump_pct: float = FUEL_JUMP_PCT, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return distance and fuel use for each trip with more than one reading.

    Distance is the sum of each speed multiplied by the time to the next reading. Small level changes are summed
    with their sign, so sloshing cancels out. Jumps are counted but excluded from fuel use. `pct_per_100km` is
    based on `gauged_km`, the distance over which the included changes were measured.
    """
    sessionized_df = with_sessions(
        silver_df,
        rules.max_pause,
        before=lag_row("event_time", "speed_kmph"),
        gauged=lag_row_where(has_valid_fuel_level(), "event_time", "fuel_level_pct"),
    )
    start = col("session_start")
    hours = when(
        col("event_time") > start,
        micros_between("before.event_time", "event_time") / to_micros(HOUR),
    )
    is_comparable = has_valid_fuel_level() & (col("gauged.event_time") >= start)
    level_drop = when(
        is_comparable, F.round(col("gauged.fuel_level_pct") - col("fuel_level_pct"), 2)
    )
    is_jump = F.abs("drop") >= jump_pct
    fuel_used = F.sum(when(~is_jump, col("drop")))
    measured_km = F.sum(when(~is_jump, col("km")))
    # A leg runs from one valid fuel level to the next, so only its last reading can have a non-null drop.
    legs_df = sessionized_df.groupBy(
        "vehicle_id", start.alias("trip_start"), "gauged.event_time"
    ).agg(
        F.max("event_time").alias("leg_end"),
        F.sum(col("before.speed_kmph") * hours).alias("km"),
        F.max(level_drop).alias("drop"),
    )
    return (
        legs_df.groupBy("vehicle_id", "trip_start")
        .agg(
            F.max("leg_end").alias("trip_end"),
            F.sum("km").alias("distance_km"),
            measured_km.alias("gauged_km"),
            fuel_used.alias("fuel_used_pct"),
            try_divide(100 * fuel_used, measured_km).alias("pct_per_100km"),
            count_if(is_jump).alias("level_jumps"),
        )
        .where(col("trip_end") > col("trip_start"))
    )


def _with_level_changes(silver_df: DataFrame) -> Timeline:
    """Return valid fuel readings with the previous reading (`before`) and `change_pct` rounded to two decimals."""
    return (
        Timeline.by_vehicle(silver_df.where(has_valid_fuel_level()))
        .look(before=lag_row("event_time", "fuel_level_pct"))
        .with_columns(
            change_pct=F.round(col("fuel_level_pct") - col("before.fuel_level_pct"), 2)
        )
    )
