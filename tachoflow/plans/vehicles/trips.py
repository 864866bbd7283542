"""Sessionize vehicle readings into trips and detect the stops between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from tachoflow.functions.geo import (
    CELL_COLUMNS,
    GPS_FIX_COLUMNS,
    gps_fix,
    great_circle_km,
    grid_cell,
    has_position,
    has_nonzero_position,
    implied_speed_kmph,
)
from tachoflow.functions.time import seconds_between
from tachoflow.functions.validity import has_valid_fuel_level
from tachoflow.operators.timeline import Timeline, lag_row, lag_row_where, with_sessions
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.sources.tables import SILVER_READINGS


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's readings into trips and summarize speed, engine temperature and GPS distance."""
    return build_trips(SILVER_READINGS.read(spark, data_dir))


def build_trips(silver_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per trip, including single-reading trips.

    `path_km` sums the distances between consecutive valid positions in the trip. A step whose implied speed
    exceeds the maximum valid speed is excluded as a GPS error and counted in `skipped_steps`.
    """
    position = when(has_position(), gps_fix())
    previous_fix = col("before")
    sessionized_df = with_sessions(
        silver_df,
        rules.max_pause,
        before=lag_row_where(has_position(), *GPS_FIX_COLUMNS),
    )
    step_km = when(
        previous_fix["event_time"] >= col("session_start"),
        great_circle_km(previous_fix, position),
    )
    is_jump = (
        implied_speed_kmph(col("step_km"), previous_fix, gps_fix()) > rules.speed_up_to
    )
    return (
        sessionized_df.withColumn("step_km", step_km)
        .groupBy("vehicle_id", col("session_start").alias("trip_start"))
        .agg(
            F.max("event_time").alias("trip_end"),
            count("*").alias("reading_count"),
            avg("speed_kmph").alias("avg_speed"),
            F.max("engine_temp_c").alias("max_engine_temp"),
            zeroifnull(F.sum(when(~is_jump, col("step_km")))).alias("path_km"),
            count_if(is_jump).alias("skipped_steps"),
        )
    )


def trip_origin_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count, distinct vehicle count and average duration per origin-destination pair."""
    return aggregate_trips_by_cell_pair(SILVER_READINGS.read(spark, data_dir))


def aggregate_trips_by_cell_pair(
    silver_df: DataFrame, cells_per_degree: int = 100, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate trips by origin and destination grid cell, measuring each from its first to its last valid position.

    Readings without a valid position still count for sessionization. Trips with fewer than two valid
    positions are excluded.
    """
    origin = {f"from_{cell}": min_by(cell, "event_time") for cell in CELL_COLUMNS}
    destination = {f"to_{cell}": max_by(cell, "event_time") for cell in CELL_COLUMNS}
    endpoints = origin | destination
    positions_df = (
        with_sessions(silver_df, rules.max_pause)
        .where("is_geo_valid")
        .select(
            "vehicle_id", "session_start", "event_time", *grid_cell(cells_per_degree)
        )
    )
    return (
        positions_df.groupBy("vehicle_id", "session_start")
        .agg(
            seconds_between(F.min("event_time"), F.max("event_time")).alias(
                "duration_sec"
            ),
            *[cell.alias(name) for name, cell in endpoints.items()],
        )
        .where(col("duration_sec") > 0)
        .groupBy(*endpoints)
        .agg(
            count("*").alias("trip_count"),
            count_distinct("vehicle_id").alias("vehicle_count"),
            avg("duration_sec").alias("avg_duration_sec"),
        )
    )


def parking_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List parking stops between trips with their location, duration and fuel level change."""
    return detect_stops(SILVER_READINGS.read(spark, data_dir))


def detect_stops(silver_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per stop between two trips, located at the last valid, nonzero position before the stop.

    `fuel_change_pct` is null unless the readings on both sides of the stop have a valid fuel level.
    """
    levels_df = silver_df.withColumn(
        "level", when(has_valid_fuel_level(), col("fuel_level_pct"))
    )
    last_position = lag_row_where(has_nonzero_position(), "latitude", "longitude")
    pairs_df = (
        Timeline.by_vehicle(levels_df)
        .look(before=lag_row("event_time", "level"), place=last_position)
        .rows
    )
    parked_sec = seconds_between("before.event_time", "event_time")
    return pairs_df.where(parked_sec > rules.max_pause.total_seconds()).select(
        "vehicle_id",
        col("before.event_time").alias("parked_from"),
        col("event_time").alias("parked_until"),
        parked_sec.alias("parked_sec"),
        "place.*",
        F.round(col("level") - col("before.level"), 2).alias("fuel_change_pct"),
    )
