"""Backfill readings that the streaming queries missed, usually because they arrived late."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc_nulls_first,
    lag,
    lit,
    timestamp_micros,
)

from tachoflow.functions.time import to_micros, period_index
from tachoflow.functions.validity import is_valid
from tachoflow.operators.curate import GOLD_PRECEDENCE, deduplicate_readings, to_silver
from tachoflow.operators.metrics import build_aggregates, aggregate_by_window
from tachoflow.operators.skew import broadcast_if_small
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.schemas import READING_KEY, READING_KEY_BY_TIME
from tachoflow.session import materialize

# Maximum number of time ranges in a scan filter. Beyond this, the closest are merged, which only widens the filter.
MAX_FILTER_RANGES = 32


def find_missing_readings(
    silver: DataFrame,
    bronze: DataFrame,
    rules: Rules = DEFAULT_RULES,
    arrival_col: str = "ingestion_time",
) -> DataFrame:
    """Return valid bronze readings missing from silver, as silver rows, keeping the earliest duplicate by `arrival_col`."""
    existing = filter_to_affected_windows(silver, bronze, rules)
    return (
        to_silver(bronze, rules, arrival_col)
        .join(existing, READING_KEY_BY_TIME, "anti")
        .select(*silver.columns)
    )


def recompute_incomplete_windows(
    silver: DataFrame, bronze: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return fully recomputed metrics and `added_count` for each window with missing readings, ready to upsert."""
    existing = filter_to_affected_windows(silver, bronze, rules).select(
        *READING_KEY, lit(False).alias("is_added"), *GOLD_PRECEDENCE
    )
    incoming = bronze.where(is_valid(rules)).select(
        *READING_KEY, lit(True).alias("is_added"), *GOLD_PRECEDENCE
    )
    # A single deduplication pass prefers the existing silver row and otherwise keeps the earliest bronze row.
    return _aggregate_changed_windows(
        deduplicate_readings(
            existing.unionByName(incoming), ["is_added", *GOLD_PRECEDENCE]
        ),
        rules,
    )


def recompute_windows_with_missing(
    silver: DataFrame, missing: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like `recompute_incomplete_windows`, but skip deduplication for readings already known to be missing from silver."""
    existing = filter_to_affected_windows(silver, missing, rules).withColumn(
        "is_added", lit(False)
    )
    return _aggregate_changed_windows(
        existing.unionByName(missing.withColumn("is_added", lit(True))), rules
    )


def filter_to_affected_windows(
    silver: DataFrame, bronze: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the silver rows that share a vehicle and gold window with a valid bronze row.

    Silver holds years of data while a repair covers a few hours, so an event-time filter prunes most of the scan.
    """
    window = period_index("event_time", rules.window).alias("_window")
    affected_windows = materialize(
        bronze.where(is_valid(rules)).select("vehicle_id", window).distinct()
    )
    candidates = silver.where(
        _build_time_range_filter(affected_windows, to_micros(rules.window))
    ).select("*", window)
    return candidates.join(
        broadcast_if_small(affected_windows), affected_windows.columns, "semi"
    ).select(*silver.columns)


def _build_time_range_filter(affected_windows: DataFrame, window_micros: int) -> Column:
    """Build a predicate of event-time ranges that cover all affected windows, split at the largest gaps.

    A single min/max range could be far too wide, because devices with unset clocks report timestamps in 1970.
    """
    window = col("_window")
    gaps = (
        affected_windows.select(window)
        .distinct()
        .withColumn("before", lag(window).over(Window.orderBy(window)))
    )
    largest_gaps = sorted(
        gaps.orderBy(desc_nulls_first(window - col("before"))).take(MAX_FILTER_RANGES)
    )
    if not largest_gaps:
        return lit(False)
    starts, ends = zip(*largest_gaps, strict=True)
    ends = [*ends[1:], affected_windows.agg(F.max(window)).first()[0]]

    def window_start(index: int) -> Column:
        return timestamp_micros(lit(index * window_micros))

    time = col("event_time")
    ranges = [
        (time >= window_start(start)) & (time < window_start(end + 1))
        for start, end in zip(starts, ends, strict=True)
    ]
    return reduce(operator.or_, ranges)


def _aggregate_changed_windows(readings: DataFrame, rules: Rules) -> DataFrame:
    aggregates = [*build_aggregates(), count_if("is_added").alias("added_count")]
    return aggregate_by_window(readings, aggregates, rules.window).where(
        col("added_count") > 0
    )
