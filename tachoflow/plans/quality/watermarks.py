"""Estimate in batch, from ingestion times, how much data a watermark would drop in the streaming silver job.

A row's `front` is the maximum event time among the valid rows ingested before it. The row is late if its
event time is behind that maximum by at least the lateness limit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from tachoflow.functions.time import MINUTE, to_micros, micros_between, seconds_between
from tachoflow.functions.validity import is_valid
from tachoflow.operators.skew import skew_aware_join
from tachoflow.operators.timeline import Timeline, max_preceding
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.schemas import READING_KEY
from tachoflow.session import materialize
from tachoflow.sources.tables import BRONZE_READINGS

LATENESS_LIMITS_MINUTES = (1, 5, 10, 30, 60, 360, 1440)


def lateness_bound_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many readings the streaming silver job would drop with lateness limits from a minute to a day."""
    return count_losses_by_limit(BRONZE_READINGS.read(spark, data_dir))


def count_losses_by_limit(
    bronze: DataFrame,
    limits: Sequence[int] = LATENESS_LIMITS_MINUTES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """For each limit in minutes, count the valid rows that would be late and the readings with only late rows."""
    valid = bronze.where(is_valid(rules))
    max_event_times = materialize(
        _max_over_earlier_loads(valid, front=col("event_time"))
    )
    lag_micros = micros_between("event_time", "front")
    late_counts = [
        count_if(lag_micros >= to_micros(limit * MINUTE)) for limit in limits
    ]
    readings = (
        skew_aware_join(valid, max_event_times, ["ingestion_time"])
        .groupBy(*READING_KEY)
        .agg(count("*").alias("rows"), array(*late_counts).alias("late"))
    )

    def loss_stats(index: int, limit: int) -> Column:
        late_count = col("late")[index]
        lost_count = count_if(late_count == col("rows"))
        return struct(
            lit(limit).alias("limit_minutes"),
            zeroifnull(F.sum(late_count)).alias("late_rows"),
            lost_count.alias("lost_readings"),
            try_divide(lost_count, count("*")).alias("lost_share"),
        )

    totals = readings.agg(
        array(*[loss_stats(index, limit) for index, limit in enumerate(limits)]).alias(
            "limits"
        )
    )
    return totals.select(inline("limits"))


def clock_lead_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the gateways whose clock skew advances the global watermark, and count the rows dropped as a result."""
    return count_losses_by_gateway(BRONZE_READINGS.read(spark, data_dir))


def count_losses_by_gateway(
    bronze: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per gateway that pushed `front` past `fair_front`, which caps event times at ingestion time.

    `exposed_rows` counts the rows ingested from any gateway while it was ahead, and `late_rows` those late only
    because of the skew. Ties on the maximum event time are attributed to the gateway whose name sorts last.
    """
    valid = bronze.where(is_valid(rules))
    maxima = _max_over_earlier_loads(
        valid,
        leader=struct("event_time", "producer_id"),
        fair_front=least("event_time", "ingestion_time"),
    )
    max_event_times = maxima.select(
        "ingestion_time", "fair_front", "leader.*"
    ).withColumnRenamed("event_time", "front")

    def is_late(max_time_column: str) -> Column:
        return micros_between("event_time", max_time_column) >= to_micros(
            rules.lateness
        )

    future_dated = materialize(max_event_times.where(col("front") > col("fair_front")))
    return (
        skew_aware_join(
            valid.drop("producer_id"), future_dated, ["ingestion_time"], "inner"
        )
        .groupBy("producer_id")
        .agg(
            count("*").alias("exposed_rows"),
            count_if(is_late("front") & ~is_late("fair_front")).alias("late_rows"),
            F.max(seconds_between("fair_front", "front")).alias("max_lead_sec"),
        )
    )


def _max_over_earlier_loads(df: DataFrame, **exprs: Column) -> DataFrame:
    """For each ingestion time, return the maximum of each expression over all earlier loads (null for the first)."""
    loads = df.groupBy("ingestion_time").agg(
        *[F.max(expr).alias(name) for name, expr in exprs.items()]
    )
    timeline = Timeline.in_periods(materialize(loads), [], "ingestion_time", MINUTE)
    return timeline.look(**{name: max_preceding(col(name)) for name in exprs}).rows
