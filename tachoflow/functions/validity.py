"""Validation checks for readings. Each is a simple comparison that supports Parquet predicate pushdown."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tachoflow.rules import DEFAULT_RULES, Rules

# A reading is unusable if any of these fields is null.
REQUIRED_FIELDS = ["vehicle_id", "event_time", "speed_kmph", "engine_temp_c"]


def is_complete() -> Column:
    """Check that all required fields are non-null. Empty strings count as present."""
    return reduce(operator.and_, [col(name).isNotNull() for name in REQUIRED_FIELDS])


def has_valid_speed(rules: Rules = DEFAULT_RULES) -> Column:
    """Check that the speed is in range."""
    return (col("speed_kmph") > rules.speed_above) & (
        col("speed_kmph") <= rules.speed_up_to
    )


def has_valid_temp(rules: Rules = DEFAULT_RULES) -> Column:
    """Check that the engine temperature is in range."""
    return col("engine_temp_c").between(rules.temp_from, rules.temp_up_to)


def is_valid(rules: Rules = DEFAULT_RULES) -> Column:
    """Check that the reading passes silver layer validation. The result is never null."""
    return is_complete() & has_valid_speed(rules) & has_valid_temp(rules)


def first_failed_rule(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the name of the first rule that the reading fails, or null for a valid reading."""
    return (
        when(~is_complete(), "incomplete")
        .when(~has_valid_speed(rules), "speed")
        .when(~has_valid_temp(rules), "temperature")
    )


def has_valid_fuel_level() -> Column:
    """Check that the fuel level is between 0 and 100. Silver does not validate it, so downstream consumers must."""
    return col("fuel_level_pct").between(0, 100)
