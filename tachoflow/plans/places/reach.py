"""Estimate travel times from observed fleet movements, without road network data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, struct

from tachoflow.functions.geo import CELL_COLUMNS, grid_cell, has_position
from tachoflow.functions.time import floor_div, seconds_between
from tachoflow.operators.routes import compute_shortest_path_costs
from tachoflow.operators.timeline import Timeline, lag_row
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.schemas import READING_KEY
from tachoflow.sources.tables import SILVER_READINGS


def travel_time_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the travel time to each grid cell from the busiest cell of a region."""
    return compute_travel_times(SILVER_READINGS.read(spark, data_dir))


def compute_travel_times(
    silver: DataFrame, cells_per_degree: int = 100, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the shortest-path `travel_sec` over observed edges for each grid cell reachable from any origin.

    Each one-degree square with readings has one origin: the cell with the most readings (lowest cell key on a tie).
    """
    cell_readings = silver.where(has_position()).select(
        *READING_KEY, *grid_cell(cells_per_degree)
    )
    origin_cells = (
        cell_readings.groupBy(*CELL_COLUMNS)
        .count()
        .groupBy(*[floor_div(col(name), cells_per_degree) for name in CELL_COLUMNS])
        .agg(F.min(struct(-col("count"), *CELL_COLUMNS)).alias("base"))
        .select(*[f"base.{name}" for name in CELL_COLUMNS])
    )
    return compute_shortest_path_costs(
        build_cell_edges(cell_readings, rules), origin_cells
    ).withColumnRenamed("cost", "travel_sec")


def build_cell_edges(
    cell_readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build directed edges from vehicle transitions between adjacent cells that took at most `rules.max_pause`.

    An edge's `cost` is the mean time in seconds from entering the source cell to entering the destination cell.
    """
    cell = struct(*CELL_COLUMNS)
    previous_entry = col("left")
    cell_entries = (
        Timeline.by_vehicle(cell_readings)
        .look(previous_cell=lag_row(*CELL_COLUMNS))
        .where(~cell.eqNullSafe(col("previous_cell")))
        .select(*CELL_COLUMNS)
        .settled()
        .look(left=lag_row("event_time", *CELL_COLUMNS))
        .rows
    )
    duration = seconds_between(previous_entry["event_time"], "event_time")
    cell_distance = greatest(
        *[F.abs(col(name) - previous_entry[name]) for name in CELL_COLUMNS]
    )
    return (
        cell_entries.where(
            (cell_distance <= 1) & (duration <= rules.max_pause.total_seconds())
        )
        .groupBy(
            *[previous_entry[name].alias(name) for name in CELL_COLUMNS],
            *[col(name).alias(f"to_{name}") for name in CELL_COLUMNS],
        )
        .agg(avg(duration).alias("cost"))
    )
