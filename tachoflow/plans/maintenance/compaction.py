"""Compact the small files written by streaming jobs into fewer, larger files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, input_file_name, regexp_extract

from tachoflow.schemas import BRONZE_SCHEMA
from tachoflow.session import new_workspace
from tachoflow.sinks.snapshot import SnapshotTable
from tachoflow.sources.tables import BRONZE_READINGS


def bronze_compact_by_day(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite all bronze rows unchanged, partitioned by event day, and return control totals per partition.

    Rows with a null event time go to a separate partition with a null `event_day`. The source is not
    modified, and a rerun overwrites the partitions. File sizes are roughly
    `spark.sql.adaptive.advisoryPartitionSizeInBytes`, and large days are split across multiple write tasks.
    """
    base_path = work_dir or new_workspace(spark, "compaction")
    table = SnapshotTable(
        spark, f"{base_path}/bronze_by_day", BRONZE_SCHEMA, by="event_time"
    )
    table.overwrite(BRONZE_READINGS.read(spark, data_dir))
    return compute_partition_totals(table.read())


def compute_partition_totals(compacted: DataFrame) -> DataFrame:
    """Compute control totals per daily partition. The day is parsed from the file path to expose misplaced rows."""
    with_file_path = compacted.withColumn("file", input_file_name())
    file_vehicle_totals = with_file_path.groupBy("file", "vehicle_id").agg(
        count("*").alias("rows"),
        F.sum("speed_kmph").alias("speeds"),
        F.max("ingestion_time").alias("ingested"),
    )
    partition_date = regexp_extract("file", "period=([^/]+)/[^/]+$", 1).try_cast("date")
    return file_vehicle_totals.groupBy(partition_date.alias("event_day")).agg(
        F.sum("rows").alias("row_count"),
        count_distinct("vehicle_id").alias("vehicle_count"),
        F.sum("speeds").alias("speed_sum"),
        F.max("ingested").alias("last_ingestion_time"),
        count_distinct("file").alias("file_count"),
    )
