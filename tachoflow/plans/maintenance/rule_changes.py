"""Preview the impact of validation rule changes on the gold tables without rebuilding them."""

import operator
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnull, struct, when

from tachoflow.functions.time import utc_day
from tachoflow.functions.validity import is_valid
from tachoflow.operators.curate import GOLD_PRECEDENCE
from tachoflow.operators.metrics import METRICS, build_aggregates, aggregate_by_window
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.schemas import READING_KEY, WINDOW_KEY
from tachoflow.sources.tables import BRONZE_READINGS

RELAXED_RULES = replace(DEFAULT_RULES, speed_above=-1, temp_from=0)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily impact on gold if silver kept readings from stationary vehicles and cold engines."""
    return changed_windows(BRONZE_READINGS.read(spark, data_dir), RELAXED_RULES)


def changed_windows(
    bronze: DataFrame, proposed_rules: Rules, current_rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the windows that the proposed rules would add, remove, change and leave unchanged per UTC day.

    `avg_speed_shift` is the mean speed difference over windows present under both rule sets. Deduplication
    is applied per rule set, because a duplicate that becomes valid can take precedence over the current record.
    """
    if proposed_rules.window != current_rules.window:
        raise ValueError("windows of different lengths cannot be compared")

    rule_sets = {"old": current_rules, "new": proposed_rules}
    gold = aggregate_by_window(
        _deduplicate_per_rule_set(bronze, rule_sets),
        build_aggregates(),
        current_rules.window,
        keys=["vehicle_id", "side"],
    )
    pivot_aggregates = [
        F.max(when(col("side") == rule_set_name, col(metric.column))).alias(
            f"{rule_set_name}_{metric.column}"
        )
        for rule_set_name in rule_sets
        for metric in METRICS
    ]
    has_changed = reduce(
        operator.or_,
        [col(f"old_{m.column}") != col(f"new_{m.column}") for m in METRICS],
    )
    return (
        gold.groupBy(*WINDOW_KEY)
        .agg(*pivot_aggregates)
        .groupBy(utc_day("window_start").alias("event_day"))
        .agg(
            count_if(isnull("old_event_count")).alias("added_windows"),
            count_if(isnull("new_event_count")).alias("removed_windows"),
            count_if(has_changed).alias("changed_windows"),
            count_if(~has_changed).alias("unchanged_windows"),
            avg(col("new_avg_speed") - col("old_avg_speed")).alias("avg_speed_shift"),
        )
    )


def _deduplicate_per_rule_set(
    bronze: DataFrame, rule_sets: dict[str, Rules]
) -> DataFrame:
    """Keep the highest-precedence valid record per reading key and rule set (`side`), in one scan and one shuffle."""
    validity_predicates = {name: is_valid(rules) for name, rules in rule_sets.items()}
    dedup_aggregates = [
        F.min(when(predicate, struct(*GOLD_PRECEDENCE))).alias(name)
        for name, predicate in validity_predicates.items()
    ]
    readings = (
        bronze.where(reduce(operator.or_, validity_predicates.values()))
        .groupBy(*READING_KEY)
        .agg(*dedup_aggregates)
    )
    deduplicated = readings.unpivot(READING_KEY, list(rule_sets), "side", "copy").where(
        col("copy").isNotNull()
    )
    return deduplicated.select("side", *READING_KEY, "copy.*")
