"""Episode detection: runs of consecutive readings in which a vehicle stays in the same state."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, struct, when

from tachoflow.functions.time import seconds_between
from tachoflow.operators.timeline import (
    Timeline,
    lead_row,
    max_preceding,
    lag_row,
    count_following,
    sum_preceding,
    with_sessions,
)
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.schemas import READING_KEY
from tachoflow.session import materialize
from tachoflow.sources.tables import BRONZE_READINGS, SILVER_READINGS


def hot_engine_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List engine overheating episodes with their time range and peak temperature."""
    return detect_overheat_episodes(SILVER_READINGS.read(spark, data_dir))


def detect_overheat_episodes(
    silver_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per run of hot readings. A run ends at a non-hot reading or a gap over `rules.max_pause`."""
    episodes_df = _group_by_episode(silver_df, col("is_engine_hot"), rules).agg(
        F.min("event_time").alias("episode_start"),
        F.max("event_time").alias("episode_end"),
        count("*").alias("reading_count"),
        F.max("engine_temp_c").alias("peak_temp"),
        F.min(struct(-col("engine_temp_c"), "event_time"))["event_time"].alias(
            "peak_time"
        ),
        avg("speed_kmph").alias("avg_speed"),
    )
    return episodes_df.drop("spell")


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each episode in which a vehicle stayed above 120 km/h, with its top speed."""
    return detect_speeding_episodes(SILVER_READINGS.read(spark, data_dir))


def detect_speeding_episodes(
    silver_df: DataFrame, limit_kmph: float = 120, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per run of readings above the limit, excluding single readings as possible sensor spikes."""
    excess_kmph = col("speed_kmph") - limit_kmph
    episodes_df = _group_by_episode(silver_df, excess_kmph > 0, rules).agg(
        F.min("event_time").alias("episode_start"),
        F.max("event_time").alias("episode_end"),
        count("*").alias("reading_count"),
        F.max("speed_kmph").alias("top_speed"),
        avg(excess_kmph).alias("avg_excess"),
    )
    return episodes_df.where(col("reading_count") > 1).drop("spell")


def idle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a vehicle idled for at least two minutes."""
    return detect_idle_episodes(BRONZE_READINGS.read(spark, data_dir))


def detect_idle_episodes(
    bronze: DataFrame,
    min_duration: timedelta = timedelta(minutes=2),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per run of zero-speed readings lasting at least `min_duration`.

    Requires bronze because silver drops zero-speed readings. Engine temperature is not validated.
    Readings are deduplicated by earliest ingestion time, with ties broken by lowest speed.
    """
    is_valid = (
        col("vehicle_id").isNotNull()
        & col("event_time").isNotNull()
        & col("speed_kmph").between(0, rules.speed_up_to)
    )
    first_idle_ingestion = F.min(when(col("speed_kmph") == 0, col("ingestion_time")))
    is_idle = first_idle_ingestion.eqNullSafe(F.min("ingestion_time"))
    deduped_df = materialize(
        bronze.where(is_valid).groupBy(*READING_KEY).agg(is_idle.alias("is_standing"))
    )
    episodes_df = _group_by_episode(deduped_df, col("is_standing"), rules).agg(
        F.min("event_time").alias("idle_start"),
        F.max("event_time").alias("idle_end"),
        seconds_between(F.min("event_time"), F.max("event_time")).alias("idle_sec"),
        count("*").alias("reading_count"),
    )
    return episodes_df.where(col("idle_sec") >= min_duration.total_seconds()).drop(
        "spell"
    )


def vehicle_producer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 dimension that tracks which gateway each vehicle reported through."""
    return build_gateway_history(SILVER_READINGS.read(spark, data_dir))


def build_gateway_history(silver_df: DataFrame) -> DataFrame:
    """Return one numbered version per run of readings through the same gateway, regardless of time gaps.

    A version is valid until the next begins, so validity periods are contiguous and do not overlap. Readings
    with a null `producer_id` are ignored.
    """
    versions = (
        Timeline.by_vehicle(silver_df.where(col("producer_id").isNotNull()))
        .look(before=lag_row("producer_id"), rows_left=count_following())
        .where(~col("producer_id").eqNullSafe(col("before.producer_id")))
        .select("producer_id", "rows_left")
        .settled()
        .look(
            versions_before=sum_preceding(lit(1)),
            successor=lead_row("event_time", "rows_left"),
        )
    )
    return versions.rows.select(
        "vehicle_id",
        (col("versions_before") + 1).alias("version_number"),
        "producer_id",
        col("event_time").alias("valid_from"),
        col("successor.event_time").alias("valid_to"),
        col("successor").isNull().alias("is_current"),
        (col("rows_left") - coalesce("successor.rows_left", lit(-1))).alias(
            "reading_count"
        ),
    )


def _group_by_episode(
    readings_df: DataFrame, condition: Column, rules: Rules
) -> GroupedData:
    """Group the readings that match `condition` by vehicle and episode key (`spell`).

    Readings belong to the same episode if they are in the same session with no non-matching reading between them.
    """
    last_break = max_preceding(when(~condition, col("event_time")))
    matching_df = with_sessions(
        readings_df, rules.max_pause, last_break=last_break
    ).where(condition)
    return matching_df.groupBy(
        "vehicle_id", greatest("session_start", "last_break").alias("spell")
    )
