"""Estimate the readings missing from bronze based on each tracker's reporting interval."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide, when

from tachoflow.functions.time import seconds_between
from tachoflow.operators.quantiles import build_histogram, percentile, count_where
from tachoflow.operators.timeline import Timeline, lag_row
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.schemas import READING_KEY
from tachoflow.session import materialize
from tachoflow.sources.tables import BRONZE_READINGS


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each tracker's reporting interval and count the readings missing from its trips in bronze."""
    return missed_readings(BRONZE_READINGS.read(spark, data_dir))


def missed_readings(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimate missed readings per vehicle from the gaps, in whole seconds, between its readings (valid or not).

    `usual_interval_sec` is the median gap. A gap of about three intervals counts as two missed readings, whether
    never sent, lost at the hub or unparseable. Long gaps are indistinguishable from parking and are excluded.

    `is_steady` is true if more than half of the gaps are within 10% of the interval. An ID shared by several
    trackers is not steady, so its `missed_readings` and `received_share` are null.
    """
    readings = materialize(bronze.select(*READING_KEY).dropna().distinct())
    gap_sec = F.round(seconds_between("before.event_time", "event_time")).cast("long")
    gaps = (
        Timeline.by_vehicle(readings)
        .look(before=lag_row("event_time"))
        .rows.withColumn("step", gap_sec)
        .where(col("step") <= rules.max_pause.total_seconds())
    )
    gap = col("value")
    interval = col("usual_interval_sec")
    missed_per_gap = greatest(
        F.round(try_divide(gap, interval)).cast("long") - 1, lit(0)
    )
    is_steady = (interval > 0) & (
        2 * count_where(10 * F.abs(gap - interval) <= interval) > F.sum("count")
    )
    return (
        build_histogram(gaps, ["vehicle_id"], "step")
        .withColumn(
            "usual_interval_sec", percentile(50).over(Window.partitionBy("vehicle_id"))
        )
        .groupBy("vehicle_id", "usual_interval_sec")
        .agg(
            F.sum("count").alias("step_count"),
            is_steady.alias("is_steady"),
            when(is_steady, F.sum(missed_per_gap * col("count"))).alias(
                "missed_readings"
            ),
        )
        .withColumn(
            "received_share",
            col("step_count") / (col("step_count") + col("missed_readings")),
        )
    )
