"""Silver layer: validate and deduplicate readings, then add unit conversions and flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from tachoflow.functions.geo import has_valid_coordinates
from tachoflow.functions.validity import is_valid
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.schemas import MEASURES, READING_KEY_BY_TIME, SILVER_SCHEMA

# Conversion factor from km/h to m/s. The definition of speed_mps uses exactly these six decimals.
MPS_PER_KMPH = 0.277778

# Leading columns of the deduplication order. Duplicates that tie on these produce the same gold metrics.
GOLD_PRECEDENCE = ["ingestion_time", "speed_kmph", "engine_temp_c"]


def dedup_order(arrival_col: str = "ingestion_time") -> list[str]:
    """Return the sort columns for deduplication. The first row in ascending order is kept (nulls first, NaN last)."""
    return list(
        dict.fromkeys([arrival_col, *MEASURES, "producer_id", "ingestion_time"])
    )


def deduplicate_readings(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Keep the first row per vehicle and event time, sorted ascending by `order_cols`.

    Unlike `dropDuplicates`, this does not depend on input order. Spark keeps only the top-ranked row both before
    and after the shuffle, so a heavily duplicated reading is reduced to one row per task before it is shuffled.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*READING_KEY_BY_TIME).orderBy(*order_cols)
    )
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def get_valid_readings(
    bronze: DataFrame, rules: Rules = DEFAULT_RULES, arrival_col: str = "ingestion_time"
) -> DataFrame:
    """Return one valid bronze row per vehicle and event time.

    Validation runs before deduplication so that an invalid duplicate cannot displace a valid row.
    """
    return deduplicate_readings(bronze.where(is_valid(rules)), dedup_order(arrival_col))


def derived_columns(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the expressions for the derived silver columns, keyed by column name."""
    speed = col("speed_kmph").cast("double")
    return {
        "speed_mps": F.round(speed * MPS_PER_KMPH, 2),
        "is_vehicle_moving": speed > rules.moving_above,
        "is_engine_hot": col("engine_temp_c") >= rules.hot_from,
        "is_geo_valid": has_valid_coordinates(),
        "ingestion_delay_sec": unix_seconds("ingestion_time")
        - unix_seconds("event_time"),
    }


def derive_silver(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the fourteen silver columns from readings that are already validated and deduplicated."""
    measures = {
        name: col(name).cast("double") for name in ("speed_kmph", "engine_temp_c")
    }
    return readings.withColumns(measures | derived_columns(rules)).select(
        *SILVER_SCHEMA.names
    )


def to_silver(
    bronze: DataFrame, rules: Rules = DEFAULT_RULES, arrival_col: str = "ingestion_time"
) -> DataFrame:
    """Transform a batch of bronze rows to silver, including late-arriving data."""
    return derive_silver(get_valid_readings(bronze, rules, arrival_col), rules)
