"""Geospatial expressions for positions, distances and grid cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    nanvl,
    pi,
    radians,
    sin,
    sqrt,
    struct,
)

from tachoflow.functions.time import HOUR, to_micros, micros_between

EARTH_RADIUS_KM = 6371.0

CELL_COLUMNS = ["lat_cell", "lon_cell"]
POSITION_COLUMNS = ["latitude", "longitude"]
GPS_FIX_COLUMNS = ["event_time", *POSITION_COLUMNS]


def has_valid_coordinates() -> Column:
    """Return false if either coordinate is out of range or NaN, else null if either is null, else true."""
    return (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)


def has_position() -> Column:
    """Check that a silver row has `is_geo_valid` set and both coordinates are non-null."""
    return (
        col("is_geo_valid") & col("latitude").isNotNull() & col("longitude").isNotNull()
    )


def has_nonzero_position() -> Column:
    """Check that a silver row has a position other than (0, 0), which trackers send when they have no GPS fix."""
    return has_position() & ((col("latitude") != 0) | (col("longitude") != 0))


def gps_fix() -> Column:
    """Return the reading's event time and coordinates as a struct."""
    return struct(*GPS_FIX_COLUMNS)


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two GPS fixes, or null if any coordinate is null."""
    start_lat = radians(start["latitude"])
    end_lat = radians(end["latitude"])
    sin_half_dlat = sin((end_lat - start_lat) / 2)
    sin_half_dlon = sin(radians(end["longitude"] - start["longitude"]) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(start_lat) * cos(end_lat) * sin_half_dlon * sin_half_dlon
    )
    # For antipodal points, rounding error can push the haversine just above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(haversine)), pi() / 2)


def implied_speed_kmph(distance_km: Column, start: Column, end: Column) -> Column:
    """Return the average speed needed to cover the distance in the time between two GPS fixes."""
    return distance_km / (
        micros_between(start["event_time"], end["event_time"]) / to_micros(HOUR)
    )


def grid_cell(cells_per_degree: int) -> list[Column]:
    """Return the `lat_cell` and `lon_cell` grid indices for the reading's position."""
    return [
        floor(col(coord_col) * cells_per_degree).cast("int").alias(cell_col)
        for coord_col, cell_col in zip(POSITION_COLUMNS, CELL_COLUMNS, strict=True)
    ]
