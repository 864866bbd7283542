"""Reports on ingestion delay and gold window settling time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from tachoflow.functions.time import utc_day
from tachoflow.operators.metrics import aggregate_by_window
from tachoflow.operators.quantiles import build_histogram, percentile, count_where
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.sources.tables import SILVER_READINGS


def ingestion_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion delay per gateway and day, including which gateway clocks run ahead."""
    return summarize_gateway_delays(SILVER_READINGS.read(spark, data_dir))


def summarize_gateway_delays(
    silver: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact delay percentiles and count the readings that exceed the lateness limit or are future-dated."""
    keys = ["producer_id", "load_day"]
    histogram = build_histogram(
        silver.withColumn("load_day", utc_day("ingestion_time")),
        keys,
        "ingestion_delay_sec",
    )
    delay = col("value")
    return histogram.groupBy(*keys).agg(
        F.sum("count").alias("reading_count"),
        F.min(delay).alias("min_sec"),
        *_delay_percentiles(),
        count_where(delay > rules.lateness.total_seconds()).alias("late_count"),
        count_where(delay < 0).alias("ahead_count"),
    )


def gold_settling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day how long after a gold window ends its last reading arrives, to show when results are final."""
    return compute_settling_times(SILVER_READINGS.read(spark, data_dir))


def compute_settling_times(
    silver: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact percentiles of whole seconds from window end to last ingestion (negative if before the end)."""
    windows = aggregate_by_window(
        silver, [F.max("ingestion_time").alias("last_load")], rules.window
    ).select(
        utc_day("window_start").alias("event_day"),
        (unix_seconds("last_load") - unix_seconds("window_end")).alias("settled_sec"),
    )
    return (
        build_histogram(windows, ["event_day"], "settled_sec")
        .groupBy("event_day")
        .agg(
            F.sum("count").alias("window_count"),
            *_delay_percentiles(),
            count_where(col("value") > rules.lateness.total_seconds()).alias(
                "late_windows"
            ),
        )
    )


def _delay_percentiles() -> list[Column]:
    """Return the p50, p95, p99 and max aggregate expressions for a histogram of seconds."""
    percentiles = [
        percentile(percent).alias(f"p{percent}_sec") for percent in (50, 95, 99)
    ]
    return [*percentiles, F.max("value").alias("max_sec")]
