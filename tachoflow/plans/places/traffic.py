"""Traffic metrics on a latitude/longitude grid."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide

from tachoflow.functions.geo import CELL_COLUMNS, grid_cell, has_position
from tachoflow.functions.time import utc_hour_of_day
from tachoflow.operators.metrics import combine_by_key
from tachoflow.operators.quantiles import build_histogram, median
from tachoflow.operators.skew import skew_aware_join
from tachoflow.operators.zones import label_zones
from tachoflow.session import materialize
from tachoflow.sources.tables import SILVER_READINGS


def grid_cell_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic and congestion metrics by grid cell and hour of day."""
    return aggregate_cell_traffic(SILVER_READINGS.read(spark, data_dir))


def aggregate_cell_traffic(silver: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Compute reading and vehicle counts, exact median speed and low-speed share per cell and UTC hour of day.

    `speed_ratio` is the hour's mean speed divided by the cell's mean over all hours; below 1 indicates congestion.
    """
    group_keys = [*CELL_COLUMNS, "hour_of_day"]
    cell_readings = silver.where("is_geo_valid").select(
        "*",
        *grid_cell(cells_per_degree),
        utc_hour_of_day("event_time").alias("hour_of_day"),
    )
    medians = (
        build_histogram(cell_readings, group_keys, "speed_kmph")
        .groupBy(*group_keys)
        .agg(median().alias("median_speed"))
    )
    hourly_stats = cell_readings.groupBy(*group_keys).agg(
        count("*").alias("reading_count"),
        count_distinct("vehicle_id").alias("vehicle_count"),
        count_if(~col("is_vehicle_moving")).alias("crawling"),
        F.sum("speed_kmph").alias("speed_sum"),
    )
    reading_count = col("reading_count")
    speed_sum = col("speed_sum")
    cell_window = Window.partitionBy(*CELL_COLUMNS)
    cell_mean_speed = F.sum(speed_sum).over(cell_window) / F.sum(reading_count).over(
        cell_window
    )
    return combine_by_key([hourly_stats, medians], group_keys).select(
        *group_keys,
        reading_count,
        "vehicle_count",
        "median_speed",
        (col("crawling") / reading_count).alias("crawl_share"),
        try_divide(speed_sum / reading_count, cell_mean_speed).alias("speed_ratio"),
    )


def crawl_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect yards, stops and traffic jams by clustering adjacent low-speed grid cells."""
    return find_low_speed_zones(SILVER_READINGS.read(spark, data_dir))


def find_low_speed_zones(silver: DataFrame, min_readings: int = 3) -> DataFrame:
    """Return each 0.001-degree cell with at least `min_readings` low-speed readings, labelled with its zone.

    A zone is a connected component of these cells, of any size, identified by its lowest cell key.
    """
    cells = materialize(
        label_zones(find_low_speed_cells(silver, min_readings, cells_per_degree=1000))
    )
    zone_keys = ["zone_lat_cell", "zone_lon_cell"]
    zone_totals = cells.groupBy(*zone_keys).agg(
        count("*").alias("zone_cells"), F.sum("reading_count").alias("zone_readings")
    )
    return skew_aware_join(cells, materialize(zone_totals), zone_keys, "inner").select(
        *cells.columns, "zone_cells", "zone_readings"
    )


def find_low_speed_cells(
    silver: DataFrame, min_readings: int, cells_per_degree: int
) -> DataFrame:
    """Return the grid cells with at least `min_readings` low-speed readings, along with their `reading_count`."""
    return (
        silver.where(has_position() & ~col("is_vehicle_moving"))
        .groupBy(*grid_cell(cells_per_degree))
        .agg(count("*").alias("reading_count"))
        .where(col("reading_count") >= min_readings)
    )
