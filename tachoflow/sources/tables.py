"""Batch and streaming readers for the stored input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tachoflow import schemas
from tachoflow.folder import Folder
from tachoflow.session import create_small_df

# By default, the file source skips files over a week older than its latest file, such as those of a restored archive.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "365000d"}


def read_parquet_dir(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet data with the given schema, or return an empty DataFrame if `path` does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if Folder(spark, path).exists()
        else create_small_df(spark, [], schema)
    )


def resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Return a path the streaming file source accepts: a directory unchanged, or a glob matching a single file."""
    location = Folder(spark, path)
    if not location.is_file():
        return str(path)
    parent, _, name = location.path.rpartition("/")
    return f"{parent}/{{{name}}}"


def stream_parquet_dir(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files at or under `path`. Each micro-batch processes all new files."""
    return (
        spark.readStream.schema(schema)
        .options(**FILE_STREAM_OPTIONS)
        .parquet(resolve_stream_path(spark, path))
    )


@dataclass(frozen=True)
class StoredTable:
    """A table stored in a data directory as a file or subdirectory named `<name>.parquet`."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the whole table."""
        return (
            spark.read.schema(self.schema)
            .parquet(self.path(data_dir))
            .select(*self.schema.names)
        )

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream, starting with all existing data."""
        return stream_parquet_dir(spark, self.path(data_dir), self.schema)


HUB_ENVELOPES = StoredTable("hub_envelopes", schemas.ENVELOPE_SCHEMA)
BRONZE_READINGS = StoredTable("bronze_readings", schemas.BRONZE_SCHEMA)
SILVER_READINGS = StoredTable("silver_readings", schemas.SILVER_SCHEMA)
STORED_SPEED = StoredTable("stored_speed_5min", schemas.GOLD_SPEED_SCHEMA)
STORED_TEMP = StoredTable("stored_temp_5min", schemas.GOLD_TEMP_SCHEMA)
STORED_COUNT = StoredTable("stored_count_5min", schemas.GOLD_COUNT_SCHEMA)
SPEED_UPDATES = StoredTable("speed_updates", schemas.SPEED_UPDATE_SCHEMA)
GEOFENCES = StoredTable("geofences", schemas.GEOFENCE_SCHEMA)

STORED_GOLD = {
    "avg_speed": STORED_SPEED,
    "max_engine_temp": STORED_TEMP,
    "event_count": STORED_COUNT,
}


def read_stored_gold(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the gold tables written by earlier runs, keyed by metric name."""
    return {
        metric: table.read(spark, data_dir) for metric, table in STORED_GOLD.items()
    }
