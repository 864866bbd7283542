"""Apply retention and vehicle erasure to copies of the five tables, using the pipeline's storage layout."""

import string
from collections.abc import Collection, Mapping
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, translate, trim

from tachoflow.functions.time import utc_day
from tachoflow.operators.metrics import METRICS
from tachoflow.session import run_concurrently, materialize, new_workspace
from tachoflow.sinks.append import AppendTable
from tachoflow.sinks.gold import GoldTables
from tachoflow.sinks.removal import LayerTable, delete_rows, expire_partitions
from tachoflow.sources.tables import (
    BRONZE_READINGS,
    SILVER_READINGS,
    STORED_GOLD,
    StoredTable,
)

RETENTION_DAYS = {"bronze": 1, "silver": 4, "gold": 10}
ERASED_VEHICLES = ("V2000003", "V2000018", "V2000026")


class TableCopy(NamedTuple):
    """A persisted copy of a source table, with its layer and timestamp column."""

    source: StoredTable
    table: LayerTable
    layer: str
    time: str


def layer_retention(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    retention_days: Mapping[str, int] = RETENTION_DAYS,
) -> DataFrame:
    """Drop expired partitions from bronze, silver and gold, and count the removed and retained rows.

    Bronze and silver expire by ingestion time, gold by window start. The latest date across all tables is the
    reference date and counts toward each layer's `retention_days`, so results do not depend on wall-clock time.
    """
    table_copies = _get_or_create_copies(
        spark, data_dir, work_dir or new_workspace(spark, "retention")
    )
    table_stats = (
        _read_dated_rows(spark, table_copies)
        .groupBy("table_name")
        .agg(count("*"), utc_day(F.max("time")))
        .collect()
    )
    counts_before = {name: row_count for name, row_count, _ in table_stats}
    reference_date = max((day for _, _, day in table_stats), default=None)

    def apply_retention(table_copy: TableCopy) -> DataFrame:
        cutoff_date = reference_date and reference_date - timedelta(
            days=retention_days[table_copy.layer] - 1
        )
        if cutoff_date:
            expire_partitions(table_copy.table, cutoff_date)
        return table_copy.table.read().agg(
            lit(table_copy.source.name).alias("table_name"),
            lit(cutoff_date).cast("date").alias("keep_from"),
            (counts_before.get(table_copy.source.name, 0) - count("*")).alias(
                "removed_rows"
            ),
            count("*").alias("kept_rows"),
            count_distinct("vehicle_id").alias("kept_vehicles"),
            F.min(table_copy.time).alias("oldest_kept"),
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, apply_retention, table_copies)
    )


def vehicle_erasure(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    vehicle_ids: Collection[str] = ERASED_VEHICLES,
) -> DataFrame:
    """Delete the given vehicles' readings and metrics from every layer, and count deleted and retained rows per day."""
    table_copies = _get_or_create_copies(
        spark, data_dir, work_dir or new_workspace(spark, "erasure")
    )
    group_keys = ["table_name", utc_day("time").alias("row_day")]
    counts_before = materialize(
        _read_dated_rows(spark, table_copies).groupBy(*group_keys).count()
    )

    run_concurrently(
        spark,
        lambda table_copy: delete_rows(
            table_copy.table, matches_vehicle_ids(vehicle_ids)
        ),
        table_copies,
    )

    aggregates = [
        count("*").alias("kept_rows"),
        count_distinct("vehicle_id").alias("kept_vehicles"),
    ]
    counts_after = (
        _read_dated_rows(spark, table_copies).groupBy(*group_keys).agg(*aggregates)
    )
    erased_count = (col("count") - col("kept_rows")).alias("erased_rows")
    daily_counts = counts_before.join(
        counts_after, ["table_name", "row_day"], "left"
    ).fillna(0)
    return daily_counts.select(
        "table_name", "row_day", erased_count, "kept_rows", "kept_vehicles"
    )


def matches_vehicle_ids(vehicle_ids: Collection[str]) -> Column:
    """Return a predicate matching the given vehicle IDs, ignoring ASCII case changes and padding from trackers."""

    def normalize_id(vehicle_id: Column) -> Column:
        return translate(
            trim(vehicle_id), string.ascii_lowercase, string.ascii_uppercase
        )

    return normalize_id(col("vehicle_id")).isin(
        [normalize_id(lit(vehicle_id)) for vehicle_id in vehicle_ids]
    )


def _get_or_create_copies(
    spark: SparkSession, data_dir: str, base_path: str
) -> list[TableCopy]:
    """Return the table copies under `base_path`, initializing each only once so reruns do not restore deleted rows."""
    gold = GoldTables.per_metric(spark, f"{base_path}/gold")
    table_copies = [
        TableCopy(
            source,
            AppendTable(spark, f"{base_path}/{layer}", source.schema, "ingestion_time"),
            layer,
            "ingestion_time",
        )
        for layer, source in (("bronze", BRONZE_READINGS), ("silver", SILVER_READINGS))
    ]
    table_copies += [
        TableCopy(STORED_GOLD[m.column], gold.tables[m.table], "gold", "window_start")
        for m in METRICS
    ]

    def write_if_new(table_copy: TableCopy) -> None:
        if table_copy.table.is_new():
            table_copy.table.overwrite(table_copy.source.read(spark, data_dir))

    run_concurrently(spark, write_if_new, table_copies)
    return table_copies


def _read_dated_rows(spark: SparkSession, table_copies: list[TableCopy]) -> DataFrame:
    def read_rows(table_copy: TableCopy) -> DataFrame:
        return table_copy.table.read().select(
            lit(table_copy.source.name), "vehicle_id", table_copy.time
        )

    return reduce(
        DataFrame.union, run_concurrently(spark, read_rows, table_copies)
    ).toDF("table_name", "vehicle_id", "time")
