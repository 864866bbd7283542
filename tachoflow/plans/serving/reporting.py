"""Reporting queries that read gold tables from a separate Spark session while the pipeline keeps writing."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tachoflow.functions.time import HOUR, floor_time
from tachoflow.operators.metrics import (
    METRICS,
    Metric,
    build_aggregates,
    aggregate_by_window,
)
from tachoflow.session import LISTING_SETTINGS, run_concurrently, new_workspace
from tachoflow.sinks.gold import GoldTables
from tachoflow.sinks.views import ReportingSchema, unique_schema_name
from tachoflow.sources.tables import SILVER_READINGS, read_stored_gold


def serve_reporting_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demonstrate that a separate session, given only the gold paths, keeps reading current data across a merge.

    The session creates its views once and computes hourly totals `before` and `after` the writer merges the
    aggregates for all of silver and deletes the superseded files.
    """
    base_dir = new_workspace(spark, "reporting")
    gold = GoldTables.per_metric(spark, f"{base_dir}/gold")
    gold.start_from(read_stored_gold(spark, data_dir))
    gold.create()

    reporting_session = spark.newSession()
    for name, value in LISTING_SETTINGS.items():
        reporting_session.conf.set(name, value)
    reporting = ReportingSchema(
        reporting_session, unique_schema_name("reporting"), f"{base_dir}/warehouse"
    )
    reporting.publish_gold(f"{base_dir}/gold")
    compute_hourly_totals(reporting).write.parquet(f"{base_dir}/totals/stage=before")

    gold.merge(
        aggregate_by_window(SILVER_READINGS.read(spark, data_dir), build_aggregates())
    )
    for table in gold.tables.values():
        table.clean_up()

    totals_df = compute_hourly_totals(reporting)
    totals_df.write.parquet(f"{base_dir}/totals/stage=after")
    reporting.drop_views()
    return spark.read.parquet(f"{base_dir}/totals").select("stage", *totals_df.columns)


def compute_hourly_totals(reporting: ReportingSchema) -> DataFrame:
    """Return the row count, distinct vehicle count and metric sum per UTC hour for each metric view."""

    def aggregate_metric(metric: Metric) -> DataFrame:
        hour_start = floor_time("window_start", HOUR).alias("hour_start")
        return (
            reporting.read(metric.view)
            .groupBy(lit(metric.column).alias("metric"), hour_start)
            .agg(
                count("*").alias("row_count"),
                count_distinct("vehicle_id").alias("vehicle_count"),
                F.sum(metric.column).cast("double").alias("metric_sum"),
            )
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(reporting.spark, aggregate_metric, METRICS),
    )
