"""Jobs that rebuild and backfill silver and gold from bronze, including arbitrarily late readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tachoflow.operators.repair import (
    find_missing_readings,
    recompute_incomplete_windows,
)
from tachoflow.schemas import READING_KEY, SILVER_SCHEMA
from tachoflow.session import new_workspace
from tachoflow.sinks.append import AppendTable
from tachoflow.sources.tables import BRONZE_READINGS, SILVER_READINGS
from tachoflow.streaming.pipeline import Pipeline

STORED_LOAD = "stored"


def bronze_to_gold_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild silver and the three gold tables from all of bronze in one batch, including late-arriving readings.

    Readings are shuffled only once, for deduplication. This also sorts each silver file by event time, so time
    filters can skip most of it. Rerunning in the same directory overwrites the tables. `work_dir` may be the
    base directory of a stopped `Pipeline`, whose streams and views then resume from the rebuilt tables.
    """
    pipeline = Pipeline(
        spark,
        None,
        work_dir or new_workspace(spark, "backfill"),
        layers=["silver", "gold"],
    )
    pipeline.rebuild(BRONZE_READINGS.read(spark, data_dir))
    return pipeline.gold.read()


def silver_late_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append valid bronze readings missing from silver to a copy of silver, and flag them with `is_added`.

    Existing silver readings are never updated, even if bronze differs, so the job is idempotent.
    """
    base_dir = work_dir or new_workspace(spark, "late-backfill")
    silver = AppendTable(
        spark, f"{base_dir}/silver", SILVER_SCHEMA, by="ingestion_time"
    )
    if silver.is_new():
        silver.append(SILVER_READINGS.read(spark, data_dir), STORED_LOAD)
    silver.append(
        find_missing_readings(silver.read(), BRONZE_READINGS.read(spark, data_dir))
    )
    return silver.read_with_load().select(
        *READING_KEY,
        "speed_kmph",
        "engine_temp_c",
        "ingestion_time",
        "ingestion_delay_sec",
        (col("load") != STORED_LOAD).alias("is_added"),
    )


def gold_window_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute only the gold windows that gain readings from bronze, using both existing and new readings."""
    return recompute_incomplete_windows(
        SILVER_READINGS.read(spark, data_dir), BRONZE_READINGS.read(spark, data_dir)
    )
