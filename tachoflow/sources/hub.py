"""The message hub that trackers publish to, read through any Spark streaming source."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tachoflow.schemas import ENVELOPE_SCHEMA
from tachoflow.sources.tables import FILE_STREAM_OPTIONS, resolve_stream_path

# Maps envelope columns to their names in Spark's Kafka source.
KAFKA_COLUMNS = {
    "hub_partition": "partition",
    "sequence_number": "offset",
    "enqueued_time": "timestamp",
    "body": "value",
}


@dataclass(frozen=True)
class Hub:
    """A streaming source of message envelopes.

    Attributes:
        format: Spark source format.
        options: Options passed through to the source.
        columns: Mapping from envelope column names to source column names, where they differ.
        schema: Explicit schema, for sources that do not provide one.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)
    schema: StructType | None = None

    @classmethod
    def files(cls, path: str, options: Mapping[str, str] | None = None) -> "Hub":
        """Create a hub backed by Parquet files of envelopes. Files that expire before being read are skipped."""
        defaults = {
            "path": str(path),
            **FILE_STREAM_OPTIONS,
            "ignoreMissingFiles": "true",
        }
        return cls("parquet", {**defaults, **(options or {})}, schema=ENVELOPE_SCHEMA)

    @classmethod
    def kafka(
        cls,
        bootstrap_servers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
    ) -> "Hub":
        """Create a hub backed by a Kafka-compatible broker. Messages that expire before being read are skipped."""
        defaults = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            # Split a hot partition's backlog across multiple tasks.
            "maxRecordsPerPartition": "1000000",
        }
        return cls("kafka", {**defaults, **(options or {})}, KAFKA_COLUMNS)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the hub's messages as a stream of envelopes."""
        options = dict(self.options)
        if "path" in options:
            options["path"] = resolve_stream_path(spark, options["path"])
        return self.to_envelopes(
            spark.readStream.options(**options).load(
                format=self.format, schema=self.schema
            )
        )

    def to_envelopes(self, df: DataFrame) -> DataFrame:
        """Rename and cast the source columns to match the envelope schema."""
        return df.select(
            *[
                col(self.columns.get(f.name, f.name)).cast(f.dataType).alias(f.name)
                for f in ENVELOPE_SCHEMA
            ]
        )
