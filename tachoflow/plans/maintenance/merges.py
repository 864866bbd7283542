"""Upsert and audit a backlog of update batches for the gold speed table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, count_if, lag, lit
from pyspark.sql.types import LongType

from tachoflow.operators.timeline import Timeline, sum_preceding
from tachoflow.operators.upsert import get_latest_updates, upsert_newer
from tachoflow.schemas import (
    GOLD_SPEED_SCHEMA,
    SPEED_UPDATE_SCHEMA,
    WINDOW_KEY,
    column_types,
    conform_to_schema,
    make_schema,
)
from tachoflow.session import materialize, new_workspace
from tachoflow.sinks.snapshot import SnapshotTable
from tachoflow.sources.tables import SPEED_UPDATES, STORED_SPEED

VERSIONED_SPEED_SCHEMA = make_schema(
    **column_types(GOLD_SPEED_SCHEMA), last_batch_id=LongType()
)


def gold_upsert_batches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert a backlog of update batches into a copy of the gold speed table, keeping the latest value per key.

    `last_batch_id` identifies the batch that set a row's value, and is null for rows that were never updated.
    """
    base_path = work_dir or new_workspace(spark, "upsert")
    table = SnapshotTable(
        spark,
        f"{base_path}/merged_speed_5min",
        VERSIONED_SPEED_SCHEMA,
        by="window_start",
    )
    if not table.locations():
        table.overwrite(
            STORED_SPEED.read(spark, data_dir).withColumn(
                "last_batch_id", lit(None).cast("long")
            )
        )
    # Infer the backlog's schema from its files; an explicit read schema would hide a schema mismatch.
    merge_backlog(table, spark.read.parquet(SPEED_UPDATES.path(data_dir)))
    return table.read()


def merge_backlog(table: SnapshotTable, backlog: DataFrame) -> None:
    """Apply all batches in one atomic merge, equivalent to applying them sequentially by ascending batch ID.

    The merge is idempotent: replayed batches have no effect, even after newer ones. A backlog with a schema
    mismatch, a null key or conflicting values for a key within a batch is rejected, leaving the table unchanged.
    """
    updates = conform_to_schema(backlog, SPEED_UPDATE_SCHEMA).withColumnRenamed(
        "batch_id", "last_batch_id"
    )
    latest_updates = get_latest_updates(updates, WINDOW_KEY, "last_batch_id")
    table.merge(
        latest_updates, partial(upsert_newer, keys=WINDOW_KEY, version="last_batch_id")
    )


def gold_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gold rows that each update batch would insert, update or leave unchanged."""
    return audit_merge(
        STORED_SPEED.read(spark, data_dir), SPEED_UPDATES.read(spark, data_dir)
    )


def audit_merge(target: DataFrame, backlog: DataFrame) -> DataFrame:
    """Return each batch's change counts and resulting `table_rows`, assuming ascending batch order.

    This is a dry run. Each update is compared with the previous entry in its window's history, which starts
    with the stored row and, after deduplication, has at most one entry per batch.
    """
    history = (
        backlog.unionByName(target, allowMissingColumns=True)
        .groupBy(*WINDOW_KEY, "batch_id")
        .agg(F.max("avg_speed").alias("value"), count("*").alias("copies"))
    )
    history_window = Window.partitionBy(*WINDOW_KEY).orderBy(
        asc_nulls_first("batch_id")
    )
    value = col("value")
    prior_value = col("prior")
    batch_counts = (
        history.withColumn("prior", lag(value).over(history_window))
        .where(col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(
            count_if(prior_value.isNull()).alias("inserted_rows"),
            count_if(prior_value != value).alias("changed_rows"),
            count_if(prior_value == value).alias("unchanged_rows"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
        )
    )
    timeline = Timeline.in_blocks(materialize(batch_counts), [], "batch_id")
    running_totals = timeline.look(
        inserted_before=sum_preceding(col("inserted_rows"))
    ).rows
    table_rows = (
        target.select(count("*")).scalar()
        + col("inserted_before")
        + col("inserted_rows")
    )
    return running_totals.select(*batch_counts.columns, table_rows.alias("table_rows"))
