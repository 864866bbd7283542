"""Explicit schemas for all tables. The library never infers a schema from data."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def column_types(schema: StructType) -> dict[str, DataType]:
    """Map column names to data types, ignoring nullability."""
    return {field.name: field.dataType for field in schema}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match the schema, without casting. Raise ValueError on missing, extra or mistyped columns."""
    if column_types(df.schema) != column_types(schema):
        raise ValueError(
            f"rows of {df.schema.simpleString()} do not fit a table of {schema.simpleString()}"
        )
    return df.select(*schema.names)


ENVELOPE_SCHEMA = make_schema(
    hub_partition=LongType(),
    sequence_number=LongType(),
    enqueued_time=TimestampType(),
    body=BinaryType(),
)

# The fields that a tracker sends in a message body.
READING_SCHEMA = make_schema(
    vehicle_id=StringType(),
    producer_id=StringType(),
    event_time=TimestampType(),
    speed_kmph=IntegerType(),
    engine_temp_c=IntegerType(),
    fuel_level_pct=DoubleType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)

BRONZE_SCHEMA = make_schema(
    **column_types(READING_SCHEMA), ingestion_time=TimestampType()
)

SILVER_SCHEMA = make_schema(
    vehicle_id=StringType(),
    producer_id=StringType(),
    event_time=TimestampType(),
    speed_kmph=DoubleType(),
    speed_mps=DoubleType(),
    is_vehicle_moving=BooleanType(),
    engine_temp_c=DoubleType(),
    is_engine_hot=BooleanType(),
    fuel_level_pct=DoubleType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    is_geo_valid=BooleanType(),
    ingestion_time=TimestampType(),
    ingestion_delay_sec=LongType(),
)

MEASURES = ["speed_kmph", "engine_temp_c", "fuel_level_pct", "latitude", "longitude"]
READING_KEY = ["vehicle_id", "event_time"]
# The same key reordered for sorting: timestamps rarely tie, so most comparisons stop at the first column.
READING_KEY_BY_TIME = ["event_time", "vehicle_id"]
WINDOW_KEY = ["vehicle_id", "window_start", "window_end"]


def _gold_schema(**metric: DataType) -> StructType:
    return make_schema(
        vehicle_id=StringType(),
        **metric,
        window_start=TimestampType(),
        window_end=TimestampType(),
    )


GOLD_SPEED_SCHEMA = _gold_schema(avg_speed=DoubleType())
GOLD_TEMP_SCHEMA = _gold_schema(max_engine_temp=DoubleType())
GOLD_COUNT_SCHEMA = _gold_schema(event_count=LongType())

GOLD_ALL_SCHEMA = make_schema(
    vehicle_id=StringType(),
    window_start=TimestampType(),
    window_end=TimestampType(),
    avg_speed=DoubleType(),
    max_engine_temp=DoubleType(),
    event_count=LongType(),
)

SPEED_UPDATE_SCHEMA = make_schema(
    batch_id=LongType(), **column_types(GOLD_SPEED_SCHEMA)
)

GEOFENCE_SCHEMA = make_schema(
    area_id=LongType(),
    kind=StringType(),
    centre_latitude=DoubleType(),
    centre_longitude=DoubleType(),
    radius_m=DoubleType(),
    polygon=ArrayType(make_schema(latitude=DoubleType(), longitude=DoubleType())),
)
