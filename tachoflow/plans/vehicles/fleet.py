"""Fleet-level tables: the vehicle dimension and peak concurrent usage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    count_if,
    explode,
    greatest,
    grouping,
    sequence,
    struct,
    timestamp_micros,
    transform,
    when,
)

from tachoflow.functions.geo import CELL_COLUMNS, grid_cell, has_position
from tachoflow.functions.time import (
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    period_index,
    utc_day,
)
from tachoflow.operators.timeline import Timeline, sum_preceding, with_sessions
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.session import materialize
from tachoflow.sources.tables import SILVER_READINGS


def vehicle_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dimension with each vehicle's time in service, main gateway and home area."""
    return build_vehicle_profiles(SILVER_READINGS.read(spark, data_dir))


def build_vehicle_profiles(
    silver_df: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Return one row per vehicle with its most frequent gateway and grid cell, breaking ties by lowest value."""
    cell = when(has_position(), struct(*grid_cell(cells_per_degree)))
    readings_df = silver_df.withColumns({"day": utc_day("event_time"), "cell": cell})
    dimensions = ["day", "producer_id", "cell"]
    counts_df = readings_df.groupingSets(
        [["vehicle_id", dim] for dim in dimensions], "vehicle_id", *dimensions
    ).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        count("*").alias("readings"),
        (grouping("day") == 0).alias("is_day"),
    )
    return counts_df.groupBy("vehicle_id").agg(
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        count_if("is_day").alias("active_days"),
        F.sum(when(col("is_day"), col("readings"))).alias("reading_count"),
        _most_common("producer_id").alias("main_producer_id"),
        *[_most_common("cell")[axis].alias(f"home_{axis}") for axis in CELL_COLUMNS],
    )


def fleet_peak_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per hour, for fleet sizing."""
    return compute_hourly_peaks(SILVER_READINGS.read(spark, data_dir))


def compute_hourly_peaks(
    silver_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per UTC hour with an active trip. Trip start and end times are both inclusive.

    Uses a sweep line to avoid comparing trips pairwise: each trip adds +1 at its start and -1 at its end, and
    the running sum is the number of active trips. A zero delta at each hour boundary within a trip ensures
    that hours with no starts or ends still get a row.
    """
    trips_df = (
        with_sessions(silver_df, rules.max_pause)
        .groupBy("vehicle_id", "session_start")
        .agg(F.max("event_time").alias("session_end"))
    )
    hours = sequence(
        period_index("session_start", HOUR), period_index("session_end", HOUR)
    )
    boundaries = transform(
        hours,
        lambda hour: greatest(
            "session_start", timestamp_micros(hour * to_micros(HOUR))
        ),
    )
    deltas_df = (
        trips_df.withColumn(
            "time", explode(array_union(boundaries, array("session_end")))
        )
        .groupBy("time")
        .agg(
            *[
                count_if(col("time") == col(f"session_{edge}")).alias(f"{edge}s")
                for edge in ("start", "end")
            ]
        )
    )
    timeline = Timeline.in_periods(materialize(deltas_df), [], "time", MINUTE)
    concurrency_df = timeline.look(
        under_way=sum_preceding(col("starts") - col("ends"))
    ).rows
    return concurrency_df.groupBy(floor_time("time", HOUR).alias("hour_start")).agg(
        F.sum("starts").alias("trips_started"),
        F.sum("ends").alias("trips_ended"),
        F.max(col("under_way") + col("starts")).alias("peak_vehicles"),
    )


def _most_common(col_name: str) -> Column:
    """Build an aggregate for the value with the most readings (lowest on a tie), or null if all values are null."""
    return F.min(when(col(col_name).isNotNull(), struct(-col("readings"), col_name)))[
        col_name
    ]
