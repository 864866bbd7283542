"""Simplify and resample GPS tracks for maps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    sequence,
    signum,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tachoflow.functions.geo import (
    GPS_FIX_COLUMNS,
    gps_fix,
    great_circle_km,
    has_position,
    has_nonzero_position,
    implied_speed_kmph,
)
from tachoflow.functions.time import (
    HOUR,
    MINUTE,
    floor_div,
    to_micros,
    micros_between,
    period_index,
)
from tachoflow.operators.simplify import simplify_tracks
from tachoflow.operators.timeline import Timeline, lead_row
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.schemas import READING_KEY
from tachoflow.sources.tables import SILVER_READINGS


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each vehicle's hourly GPS track for mapping and storage while preserving its shape."""
    return thinned_tracks(SILVER_READINGS.read(spark, data_dir))


def thinned_tracks(silver: DataFrame, tolerance_degrees: float = 0.0005) -> DataFrame:
    """Apply Douglas-Peucker simplification to the valid positions of each vehicle and UTC hour."""
    hour = period_index("event_time", HOUR).alias("hour")
    points = silver.where(has_position()).select(
        *READING_KEY, "latitude", "longitude", hour
    )
    return simplify_tracks(points, ["vehicle_id", "hour"], tolerance_degrees).drop(
        "hour"
    )


def position_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's position at every minute boundary during its trips, for map playback."""
    return resample_positions(SILVER_READINGS.read(spark, data_dir))


def resample_positions(
    silver: DataFrame, interval: timedelta = MINUTE, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Resample positions onto a shared time grid by linear interpolation between consecutive readings.

    Gaps longer than `rules.max_pause`, or whose implied speed exceeds the maximum valid speed, are not interpolated.
    """
    next_fix = col("after")
    event_micros = unix_micros("event_time")
    sample_micros = col("tick") * to_micros(interval)
    gap_micros = micros_between("event_time", next_fix["event_time"])
    speed = implied_speed_kmph(
        great_circle_km(gps_fix(), next_fix), gps_fix(), next_fix
    )
    covered_micros = when(
        (gap_micros <= to_micros(rules.max_pause)) & (speed <= rules.speed_up_to),
        gap_micros - 1,
    ).otherwise(0)
    fraction = (sample_micros - event_micros) / gap_micros
    delta_lat = next_fix["latitude"] - col("latitude")
    delta_lon = _wrap_longitude(next_fix["longitude"] - col("longitude"))
    return (
        Timeline.by_vehicle(silver.where(has_nonzero_position()))
        .look(after=lead_row(*GPS_FIX_COLUMNS))
        .with_columns(covered_until=event_micros + covered_micros)
        .with_columns(
            first=-floor_div(-event_micros, to_micros(interval)),
            last=floor_div(col("covered_until"), to_micros(interval)),
        )
        .rows.withColumn(
            "tick",
            explode(when(col("first") <= col("last"), sequence("first", "last"))),
        )
        .select(
            "vehicle_id",
            timestamp_micros(sample_micros).alias("snapshot_time"),
            (col("latitude") + zeroifnull(fraction * delta_lat)).alias("latitude"),
            _wrap_longitude(col("longitude") + zeroifnull(fraction * delta_lon)).alias(
                "longitude"
            ),
            (sample_micros > event_micros).alias("is_interpolated"),
        )
    )


def _wrap_longitude(degrees: Column) -> Column:
    """Wrap a longitude to [-180, 180] so that antimeridian crossings take the shorter path."""
    return when(F.abs(degrees) > 180, degrees - 360 * signum(degrees)).otherwise(
        degrees
    )
