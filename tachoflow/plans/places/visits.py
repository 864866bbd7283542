"""Vehicle visits and dwell times in geofenced areas and low-speed hotspots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, forall, lit, size, when

from tachoflow.functions.geo import CELL_COLUMNS, POSITION_COLUMNS, has_nonzero_position
from tachoflow.operators.fences import find_geofence_visits
from tachoflow.operators.skew import skew_aware_join
from tachoflow.plans.places.traffic import find_low_speed_cells
from tachoflow.session import materialize
from tachoflow.sources.tables import GEOFENCES, SILVER_READINGS


def geofence_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vehicle's entries to and exits from depots and restricted areas."""
    return detect_area_visits(
        SILVER_READINGS.read(spark, data_dir), GEOFENCES.read(spark, data_dir)
    )


def detect_area_visits(silver: DataFrame, areas: DataFrame) -> DataFrame:
    """Group a vehicle's consecutive valid, nonzero positions in an area into visits; `exited_at` is null if ongoing.

    An area is defined by its polygon if present, and otherwise by its circle. Areas with invalid geometry are ignored.
    """

    def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
        return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)

    radius = col("radius_m")
    centre = [col(f"centre_{name}") for name in POSITION_COLUMNS]
    is_valid_circle = (
        (radius > 0) & (radius < float("inf")) & has_valid_coordinates(*centre)
    )
    has_valid_vertices = forall(
        "polygon",
        lambda vertex: has_valid_coordinates(vertex["latitude"], vertex["longitude"]),
    )
    is_valid_geometry = when(col("polygon").isNull(), is_valid_circle).otherwise(
        (size("polygon") >= 3) & has_valid_vertices
    )
    column_renames = {
        "area_id": "fence_id",
        **{f"centre_{name}": name for name in POSITION_COLUMNS},
    }
    geofences = (
        areas.where(is_valid_geometry)
        .withColumnsRenamed(column_renames)
        .withColumn("radius_km", radius / 1000)
    )

    visits = find_geofence_visits(
        silver.where(has_nonzero_position()), geofences
    ).withColumnRenamed("fence_id", "area_id")
    return skew_aware_join(
        materialize(visits), areas.select("area_id", "kind"), ["area_id"]
    ).select(
        "vehicle_id",
        "area_id",
        "kind",
        col("visit_start").alias("entered_at"),
        col("visit_end").alias("last_inside_at"),
        "exited_at",
        "reading_count",
    )


def crawl_spot_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vehicle's visits to the fleet's low-speed hotspots, such as yards, gates and bottlenecks."""
    silver = SILVER_READINGS.read(spark, data_dir)
    return find_geofence_visits(silver, build_low_speed_geofences(silver)).drop(
        "exited_at"
    )


def build_low_speed_geofences(
    silver: DataFrame,
    min_readings: int = 5,
    radius_km: float = 0.8,
    cells_per_degree: int = 100,
) -> DataFrame:
    """Build a circular geofence centred on each grid cell with enough low-speed readings, identified by the cell key.

    The default radius covers an entire default-sized cell, even at the equator.
    """
    cell_centre = [
        ((col(cell_column) + 0.5) / cells_per_degree).alias(name)
        for cell_column, name in zip(CELL_COLUMNS, POSITION_COLUMNS, strict=True)
    ]
    return find_low_speed_cells(silver, min_readings, cells_per_degree).select(
        concat_ws(":", *CELL_COLUMNS).alias("fence_id"),
        *cell_centre,
        lit(radius_km).alias("radius_km"),
    )
