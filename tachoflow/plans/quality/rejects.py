"""Reports on the bronze rows rejected from silver and their rejection reasons."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    row_number,
    when,
    zeroifnull,
)

from tachoflow.functions.time import HOUR, floor_time
from tachoflow.functions.validity import first_failed_rule, is_valid
from tachoflow.operators.curate import dedup_order
from tachoflow.operators.skew import Crowds
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.schemas import MEASURES, READING_SCHEMA, READING_KEY, READING_KEY_BY_TIME
from tachoflow.session import new_workspace
from tachoflow.sinks.snapshot import SnapshotTable
from tachoflow.sources.tables import BRONZE_READINGS


def silver_reject_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine every bronze row rejected from silver, with all its columns and the rule it failed."""
    base_dir = work_dir or new_workspace(spark, "quarantine")
    rejected = find_rejected_rows(BRONZE_READINGS.read(spark, data_dir))
    table = SnapshotTable(
        spark, f"{base_dir}/rejected_readings", rejected.schema, by="ingestion_time"
    )
    table.overwrite(rejected)
    return table.read().select(
        *READING_KEY, "speed_kmph", "engine_temp_c", "ingestion_time", "reason"
    )


def find_rejected_rows(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return invalid and duplicate rows with a `reason`: `incomplete`, `speed`, `temperature` or `repeat`.

    Hot keys are salted so that no single task gets all their duplicates: rows are ranked within each salt bucket,
    then only the buckets' top rows are ranked against each other. All other keys need only the first ranking.
    """
    valid = bronze.where(is_valid(rules))
    hot_keys = Crowds.find(valid, READING_KEY)
    salted_window = Window.partitionBy(*READING_KEY_BY_TIME, "lane").orderBy(
        *dedup_order()
    )
    final_window = Window.partitionBy(*READING_KEY_BY_TIME, "lost_in_lane").orderBy(
        *dedup_order()
    )
    is_bucket_duplicate = col("lost_in_lane").isNotNull()
    duplicates = (
        valid.withColumn("lane", hot_keys.lane())
        .withColumn(
            "lost_in_lane", when(row_number().over(salted_window) > 1, col("lane"))
        )
        .where(is_bucket_duplicate | hot_keys.has_row())
        .withColumn("place", row_number().over(final_window))
        .where(is_bucket_duplicate | (col("place") > 1))
        .select(*bronze.columns, lit("repeat").alias("reason"))
    )
    return (
        bronze.where(~is_valid(rules))
        .withColumn("reason", first_failed_rule(rules))
        .unionByName(duplicates)
    )


def curation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per ingestion hour how many bronze rows each silver rule rejects and how many pass."""
    return compute_validation_funnel(BRONZE_READINGS.read(spark, data_dir))


def compute_validation_funnel(
    bronze: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per UTC ingestion hour, with its row count split into seven categories.

    A reading is accepted in the hour of its first valid row; its other valid rows are duplicates in their own hours.
    """
    failed_rule = first_failed_rule(rules)
    is_unreadable = coalesce(
        *[when(col(name).isNotNull(), False) for name in READING_SCHEMA.names],
        lit(True),
    )
    reasons = {
        "unreadable": is_unreadable,
        "incomplete": failed_rule == "incomplete",
        "standing": (failed_rule == "speed") & (col("speed_kmph") == 0),
        "bad_speed": failed_rule == "speed",
        "bad_temp": failed_rule == "temperature",
    }
    classified = bronze.select(
        "ingestion_time",
        floor_time("ingestion_time", HOUR).alias("hour"),
        coalesce(
            *[when(condition, reason) for reason, condition in reasons.items()],
            lit("valid"),
        ).alias("kind"),
        *[when(failed_rule.isNull(), col(name)).alias(name) for name in READING_KEY],
    )
    # A single scan yields both the counts per hour and kind, and the first ingestion time of each valid reading.
    counts = classified.groupingSets(
        [["hour", "kind"], READING_KEY], "hour", "kind", *READING_KEY
    ).agg(count("*").alias("rows"), F.min("ingestion_time").alias("first_load"))

    def count_rows(*kinds: str) -> Column:
        return zeroifnull(F.sum(when(col("kind").isin(*kinds), col("rows"))))

    accepted_count = count("vehicle_id")
    return counts.groupBy(floor_time("first_load", HOUR).alias("load_hour")).agg(
        count_rows(*reasons, "valid").alias("total_rows"),
        *[count_rows(reason).alias(f"{reason}_rows") for reason in reasons],
        (count_rows("valid") - accepted_count).alias("repeated_rows"),
        accepted_count.alias("accepted_rows"),
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that were resent with different values, where deduplication loses information."""
    return find_conflicting_duplicates(BRONZE_READINGS.read(spark, data_dir))


def find_conflicting_duplicates(bronze: DataFrame) -> DataFrame:
    """Return one row per vehicle and event time whose rows, valid or not, differ in at least one measure."""
    versions = (
        _prefilter_duplicates(
            bronze.where(col("vehicle_id").isNotNull() & col("event_time").isNotNull())
        )
        .groupBy(*READING_KEY, *MEASURES)
        .agg(
            count("*").alias("rows"),
            F.min("ingestion_time").alias("first"),
            F.max("ingestion_time").alias("last"),
        )
    )
    differing_columns = concat_ws(
        ",", *[when(_has_multiple_values(name), name) for name in MEASURES]
    )
    readings = versions.groupBy(*READING_KEY).agg(
        F.sum("rows").alias("copies"),
        count("*").alias("versions"),
        differing_columns.alias("differing_columns"),
        F.min("first").alias("first_ingestion"),
        F.max("last").alias("last_ingestion"),
    )
    return readings.where(col("versions") > 1)


def _prefilter_duplicates(df: DataFrame) -> DataFrame:
    """Filter out most readings that occur only once, so that later stages do not shuffle them."""
    hot_keys = Crowds.find(df, READING_KEY)
    return (
        df.withColumn("lane", hot_keys.lane())
        .withColumn(
            "in_lane", count("*").over(Window.partitionBy(*READING_KEY_BY_TIME, "lane"))
        )
        .where((col("in_lane") > 1) | hot_keys.has_row())
        .select(*df.columns)
    )


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that tests for multiple distinct values, where null equals only null and NaN only NaN."""
    return (F.min(column) != F.max(column)) | count(column).between(1, count("*") - 1)
