"""Catalog tables and views for querying the stored gold data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tachoflow.operators.metrics import (
    AVG_SPEED,
    EVENT_COUNT,
    MAX_ENGINE_TEMP,
    METRICS,
    Metric,
)
from tachoflow.session import run_concurrently, new_workspace
from tachoflow.sinks.catalog import register_external_table
from tachoflow.sinks.views import COMBINED_VIEW, ReportingSchema
from tachoflow.sources.tables import STORED_GOLD


def gold_tables_register(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the three gold tables under one base path, register them, and return statistics for each catalog table.

    Existing directories are not overwritten, so registering again does not lose data.
    """
    base_dir = work_dir or new_workspace(spark, "register")

    def write_and_register(metric: Metric) -> DataFrame:
        table_path = f"{base_dir}/{metric.table}"
        STORED_GOLD[metric.column].read(spark, data_dir).write.mode("ignore").parquet(
            table_path
        )
        register_external_table(spark, metric.table, metric.schema, table_path)
        return spark.table(metric.table).agg(
            lit(metric.table).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("vehicle_id").alias("vehicle_count"),
            F.sum(metric.column).cast("double").alias("metric_sum"),
            F.min("window_start").alias("first_window_start"),
            F.max("window_end").alias("last_window_end"),
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, write_and_register, METRICS)
    )


def serve_speed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the mean speeds as `gold.v_vehicle_speed_5min`, with the window length, and read the view."""
    return _publish_stored(spark, data_dir, AVG_SPEED).read(AVG_SPEED.view)


def serve_engine_temp_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the engine temperatures as `gold.v_vehicle_eng_temp`, with the window length, and read the view."""
    return _publish_stored(spark, data_dir, MAX_ENGINE_TEMP).read(MAX_ENGINE_TEMP.view)


def serve_event_count_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the reading counts as `gold.v_vehicle_event_count_5min`, with the window length, and read the view."""
    return _publish_stored(spark, data_dir, EVENT_COUNT).read(EVENT_COUNT.view)


def serve_combined_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose all three metrics as one view, in which `is_complete` is false for windows that a gold job missed."""
    reporting = _publish_stored(spark, data_dir, *METRICS)
    reporting.publish_combined()
    return reporting.read(COMBINED_VIEW)


def _publish_stored(
    spark: SparkSession, data_dir: str, *metrics: Metric
) -> ReportingSchema:
    """Publish the stored gold tables in place, without copying data."""
    reporting = ReportingSchema(spark, location=new_workspace(spark, "warehouse"))
    for metric in metrics:
        reporting.publish_folder(metric, STORED_GOLD[metric.column].path(data_dir))
    return reporting
