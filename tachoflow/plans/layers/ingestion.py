"""Streaming jobs that ingest hub messages into bronze and curate bronze into silver."""

from pyspark.sql import DataFrame, SparkSession

from tachoflow.operators.ingest import BRONZE_WITH_HUB_METADATA
from tachoflow.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from tachoflow.session import new_workspace
from tachoflow.sinks.append import AppendTable
from tachoflow.sources.hub import Hub
from tachoflow.sources.tables import BRONZE_READINGS, HUB_ENVELOPES
from tachoflow.streaming.layers import start_bronze, start_silver
from tachoflow.streaming.runner import Runner


def bronze_ingest_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream hub messages into a bronze table, with one parsed and timestamped row per message.

    Rows are neither filtered nor deduplicated, so downstream layers can be rebuilt with different rules.
    """
    base_dir = work_dir or new_workspace(spark, "bronze")
    envelopes = Hub.files(HUB_ENVELOPES.path(data_dir)).stream(spark)
    bronze = AppendTable(
        spark, f"{base_dir}/bronze", BRONZE_WITH_HUB_METADATA, by="ingestion_time"
    )
    start_bronze(Runner(base_dir), envelopes, bronze).awaitTermination()
    return bronze.read().select(*BRONZE_SCHEMA.names)


def silver_curate_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream bronze into a silver table of valid, deduplicated readings with derived units and flags.

    For each vehicle and event time, the earliest ingested row is kept; ties are broken by the lowest values.
    """
    base_dir = work_dir or new_workspace(spark, "silver")
    silver = AppendTable(
        spark, f"{base_dir}/silver", SILVER_SCHEMA, by="ingestion_time"
    )
    start_silver(
        Runner(base_dir), BRONZE_READINGS.stream(spark, data_dir), silver
    ).awaitTermination()
    return silver.read()
