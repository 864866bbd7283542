"""Detect GPS positions that parse as numbers but are physically implausible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from tachoflow.functions.geo import (
    GPS_FIX_COLUMNS,
    gps_fix,
    great_circle_km,
    has_position,
    has_nonzero_position,
    implied_speed_kmph,
)
from tachoflow.functions.time import utc_day
from tachoflow.operators.timeline import Timeline, lag_row, lag_row_where
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.schemas import READING_KEY
from tachoflow.sources.tables import SILVER_READINGS

# Poor GPS reception alone can cause a position error of this size.
RECEPTION_ERROR_KM = 1


def position_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings whose position is missing, out of range, zero, frozen or too far from the previous one."""
    return detect_position_faults(SILVER_READINGS.read(spark, data_dir))


def detect_position_faults(
    silver: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per reading with a position `fault`.

    A position that is not `missing`, `out_of_range` or `zero` is compared with the vehicle's previous such
    position. It is `frozen` if unchanged while the vehicle is moving, and a `jump` (reported with its distance)
    if the implied speed exceeds the maximum valid speed.
    """
    coord_fault = (
        when(~col("is_geo_valid"), "out_of_range")
        .when(~has_position().eqNullSafe(True), "missing")
        .when((col("latitude") == 0) & (col("longitude") == 0), "zero")
    )
    valid_fix = when(coord_fault.isNull(), gps_fix())
    prev_fix = col("before")
    distance = col("distance_km")
    is_unchanged = (prev_fix["latitude"] == col("latitude")) & (
        prev_fix["longitude"] == col("longitude")
    )
    fault = (
        when(coord_fault.isNotNull(), coord_fault)
        .when(is_unchanged & col("is_vehicle_moving"), "frozen")
        .when(
            implied_speed_kmph(distance, prev_fix, gps_fix()) > rules.speed_up_to,
            "jump",
        )
    )
    return (
        Timeline.by_vehicle(silver)
        .look(before=lag_row_where(coord_fault.isNull(), *GPS_FIX_COLUMNS))
        .rows.withColumn("distance_km", great_circle_km(prev_fix, valid_fix))
        .withColumn("fault", fault)
        .where(col("fault").isNotNull())
        .select(
            *READING_KEY,
            "fault",
            when(col("fault") == "jump", distance).alias("distance_km")
        )
    )


def shared_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs used by several trackers at once, such as the factory default, by their rate of position jumps."""
    return detect_shared_ids(SILVER_READINGS.read(spark, data_dir))


def detect_shared_ids(
    silver: DataFrame,
    min_steps: int = 20,
    max_share: float = 0.1,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the vehicles and UTC days with at least `min_steps` position steps and a jump rate above `max_share`.

    A single tracker jumps only occasionally. Trackers sharing an ID interleave, so the position jumps back and forth.
    """
    prev_fix = col("before")
    distance = col("distance_km")
    is_jump = (distance > RECEPTION_ERROR_KM) & (
        implied_speed_kmph(distance, prev_fix, gps_fix()) > rules.speed_up_to
    )
    return (
        Timeline.by_vehicle(silver.where(has_nonzero_position()))
        .look(before=lag_row(*GPS_FIX_COLUMNS))
        .rows.where(prev_fix.isNotNull())
        .withColumn("distance_km", great_circle_km(prev_fix, gps_fix()))
        .groupBy("vehicle_id", utc_day("event_time").alias("event_day"))
        .agg(
            count("*").alias("step_count"), count_if(is_jump).alias("impossible_steps")
        )
        .withColumn("impossible_share", col("impossible_steps") / col("step_count"))
        .where((col("step_count") >= min_steps) & (col("impossible_share") > max_share))
    )
