"""A continuously updated table with the latest reported state of each vehicle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from tachoflow.functions.validity import has_valid_fuel_level
from tachoflow.schemas import make_schema
from tachoflow.session import cached
from tachoflow.sinks.snapshot import SnapshotTable
from tachoflow.streaming.runner import Runner

FLEET_BUCKETS = 16

LATEST_STATE_SCHEMA = make_schema(
    vehicle_id=StringType(),
    last_event_time=TimestampType(),
    speed_kmph=DoubleType(),
    engine_temp_c=DoubleType(),
    position_time=TimestampType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    fuel_level_pct=DoubleType(),
    reading_count=LongType(),
)


def latest_state_table(
    spark: SparkSession, path: str, num_buckets: int = FLEET_BUCKETS
) -> SnapshotTable:
    """Return the latest-state table, bucketed by vehicle. A batch rewrites only the buckets with updated vehicles."""
    return SnapshotTable(
        spark, path, LATEST_STATE_SCHEMA, by="vehicle_id", span=num_buckets
    )


def latest_state(readings: DataFrame) -> DataFrame:
    """Return each vehicle's latest reading, valid position and valid fuel level, regardless of arrival order."""
    event_time = col("event_time")
    position_time = when(col("is_geo_valid"), event_time)

    def get_latest_value(col_name: str, order_by: Column) -> Column:
        return max_by(col_name, order_by).alias(col_name)

    return readings.groupBy("vehicle_id").agg(
        F.max(event_time).alias("last_event_time"),
        get_latest_value("speed_kmph", event_time),
        get_latest_value("engine_temp_c", event_time),
        F.max(position_time).alias("position_time"),
        get_latest_value("latitude", position_time),
        get_latest_value("longitude", position_time),
        get_latest_value("fuel_level_pct", when(has_valid_fuel_level(), event_time)),
        count("*").alias("reading_count"),
    )


def start_latest_state(
    runner: Runner, silver: DataFrame, table: SnapshotTable
) -> StreamingQuery:
    """Start a stream that upserts changed vehicles. State is one row per vehicle, so late data is never dropped."""

    def upsert_batch(updates: DataFrame, _batch_key: str) -> None:
        with cached(updates):
            table.upsert(updates, ["vehicle_id"])

    return runner.to_batches(
        "vehicle_latest_state_stream", latest_state(silver), upsert_batch
    )
