"""Reconcile the gold tables against metrics recomputed from silver."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tachoflow.functions.time import floor_time, shift_time
from tachoflow.operators.metrics import METRICS, aggregate_by_window, combine_by_key
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.sources.tables import SILVER_READINGS, read_stored_gold


def gold_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gold values that are missing, have no source data or differ from the values recomputed from silver."""
    return find_mismatches(
        SILVER_READINGS.read(spark, data_dir), read_stored_gold(spark, data_dir)
    )


def find_mismatches(
    silver: DataFrame,
    gold: Mapping[str, DataFrame],
    rules: Rules = DEFAULT_RULES,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return one row per metric and window where silver and the gold tables (keyed by metric) disagree.

    Only the overlapping period is compared: from the first silver window to the last gold window.
    A value is `missing` if it exists only in silver, and `unfounded` if it exists only in gold.
    """
    gold_window_starts = reduce(
        DataFrame.union, [table.select("window_start") for table in gold.values()]
    )
    period_start = silver.select(floor_time(F.min("event_time"), rules.window)).scalar()
    period_end = gold_window_starts.select(
        shift_time(F.max("window_start"), rules.window)
    ).scalar()

    aggregates = [
        metric.aggregate().alias(f"expected_{metric.column}")
        for metric in METRICS
        if metric.column in gold
    ]
    expected = aggregate_by_window(
        silver.where(col("event_time") < period_end), aggregates, rules.window
    )
    window_metrics = combine_by_key(
        [
            expected,
            *[
                table.where(col("window_start") >= period_start)
                for table in gold.values()
            ],
        ]
    )

    comparison_structs = [
        struct(
            lit(metric).alias("metric"),
            col(metric).cast("double").alias("stored_value"),
            col(f"expected_{metric}").cast("double").alias("expected_value"),
        )
        for metric in gold
    ]
    status = (
        when(
            col("stored_value").isNull() & col("expected_value").isNotNull(), "missing"
        )
        .when(
            col("stored_value").isNotNull() & col("expected_value").isNull(),
            "unfounded",
        )
        .when(
            F.abs(col("stored_value") - col("expected_value")) > tolerance, "different"
        )
    )
    return (
        window_metrics.select(
            "vehicle_id", "window_start", inline(array(*comparison_structs))
        )
        .select(
            "metric",
            "vehicle_id",
            "window_start",
            status.alias("status"),
            "stored_value",
            "expected_value",
        )
        .where(col("status").isNotNull())
    )
