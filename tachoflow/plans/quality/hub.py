"""Hub and gateway health reports: message loss, partition load and retries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, zeroifnull

from tachoflow.functions.time import HOUR, MINUTE, floor_time, seconds_between
from tachoflow.operators.ingest import parse_envelopes
from tachoflow.operators.timeline import Timeline, lag_row
from tachoflow.schemas import READING_KEY
from tachoflow.sources.tables import HUB_ENVELOPES


def hub_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the messages lost at the hub, which ingestion skips without failing."""
    return find_sequence_gaps(HUB_ENVELOPES.read(spark, data_dir))


def find_sequence_gaps(envelopes: DataFrame) -> DataFrame:
    """Return one row per sequence number gap between adjacent messages in a hub partition."""
    timeline = Timeline.in_blocks(envelopes, ["hub_partition"], "sequence_number")
    pairs = timeline.look(earlier=lag_row("sequence_number", "enqueued_time")).rows
    lost_count = col("sequence_number") - col("earlier.sequence_number") - 1
    return pairs.where(lost_count > 0).select(
        "hub_partition",
        col("earlier.sequence_number").alias("after_sequence"),
        col("sequence_number").alias("before_sequence"),
        lost_count.alias("lost_messages"),
        col("earlier.enqueued_time").alias("after_time"),
        col("enqueued_time").alias("before_time"),
    )


def hub_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure throughput, bursts and skew per hub partition and hour, for ingestion capacity planning."""
    return compute_partition_load(HUB_ENVELOPES.read(spark, data_dir))


def compute_partition_load(envelopes: DataFrame) -> DataFrame:
    """Compute message count, bytes, peak rate per minute and share of traffic per hub partition and UTC hour."""
    body_bytes = zeroifnull(length("body")).cast("long")
    per_minute = envelopes.groupBy(
        "hub_partition", floor_time("enqueued_time", MINUTE).alias("minute")
    ).agg(
        count("*").alias("messages"),
        F.sum(body_bytes).alias("bytes"),
        F.max(body_bytes).alias("largest"),
    )
    per_hour = per_minute.groupBy(
        "hub_partition", floor_time("minute", HOUR).alias("hour_start")
    ).agg(
        F.sum("messages").alias("message_count"),
        F.sum("bytes").alias("total_bytes"),
        F.max("largest").alias("largest_bytes"),
        F.max("messages").alias("peak_per_minute"),
    )
    hourly_total = F.sum("message_count").over(Window.partitionBy("hour_start"))
    return per_hour.withColumn("hour_share", col("message_count") / hourly_total)


def hub_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each gateway's retry counts and longest retry duration, which the lateness limit must cover."""
    return summarize_gateway_retries(HUB_ENVELOPES.read(spark, data_dir))


def summarize_gateway_retries(envelopes: DataFrame) -> DataFrame:
    """Aggregate retries per gateway over all messages with a vehicle ID and event time, valid or not."""
    send_count = col("sends")
    readings = (
        parse_envelopes(envelopes)
        .dropna(subset=READING_KEY)
        .groupBy("producer_id", *READING_KEY)
        .agg(
            count("*").alias("sends"),
            seconds_between(F.min("enqueued_time"), F.max("enqueued_time")).alias(
                "span"
            ),
        )
    )
    return readings.groupBy("producer_id").agg(
        count("*").alias("reading_count"),
        count_if(send_count > 1).alias("resent_readings"),
        F.sum(send_count - 1).alias("extra_messages"),
        F.max(send_count).alias("most_sends"),
        F.max("span").alias("longest_retry_sec"),
    )
