"""Data quality check for the silver table invariants that all downstream jobs rely on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from tachoflow.functions.validity import has_valid_speed, has_valid_temp, is_complete
from tachoflow.operators.curate import derived_columns
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.schemas import READING_KEY_BY_TIME
from tachoflow.sources.tables import SILVER_READINGS


def silver_invariant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows that violate each invariant, for example after a backfill or a rule change."""
    return count_invariant_violations(SILVER_READINGS.read(spark, data_dir))


def count_invariant_violations(
    silver: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per invariant (`promise`) with its violation count (`broken_rows`), all 0 for a valid table.

    A derived column is valid if recomputing it gives the same value. Among rows with the same
    vehicle and event time, all but one violate `unique_key`.
    """
    violations = {
        "required_fields": ~is_complete(),
        "speed_range": ~has_valid_speed(rules),
        "temperature_range": ~has_valid_temp(rules),
        **{
            name: ~col(name).eqNullSafe(expected)
            for name, expected in derived_columns(rules).items()
        },
    }
    violation_counts = silver.agg(
        *[count_if(condition).alias(name) for name, condition in violations.items()]
    )
    key_counts = silver.groupBy(*READING_KEY_BY_TIME).count()
    duplicate_count = key_counts.agg(
        lit("unique_key"), zeroifnull(F.sum(col("count") - 1))
    )
    return violation_counts.unpivot(
        [], list(violations), "promise", "broken_rows"
    ).union(duplicate_count)
