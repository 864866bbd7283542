"""Show the effect of the lateness limit by replaying a table in ingestion order, in half-day deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import TimestampType

from tachoflow.functions.time import EPOCH, HALF_DAY, floor_time
from tachoflow.functions.validity import is_valid
from tachoflow.operators.skew import skew_aware_join
from tachoflow.schemas import SILVER_SCHEMA, make_schema
from tachoflow.session import create_small_df, new_workspace
from tachoflow.sinks.append import AppendTable
from tachoflow.sinks.gold import GoldTables
from tachoflow.sinks.views import unique_schema_name
from tachoflow.sources.hub import Hub
from tachoflow.sources.replay import Replay
from tachoflow.sources.tables import BRONZE_READINGS, HUB_ENVELOPES, SILVER_READINGS
from tachoflow.streaming.layers import get_silver_state_store, start_gold, start_silver
from tachoflow.streaming.pipeline import Pipeline
from tachoflow.streaming.runner import AS_SOON_AS_POSSIBLE, Runner, running
from tachoflow.streaming.windows import UPDATE_FEED_SCHEMA, start_update_feed


def silver_late_drop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job over successive deliveries and reconcile the valid row count of each.

    A valid row is late if its event time is at or before the stream's watermark at the time its
    delivery arrived. `written_rows` is counted in the silver table itself; the remaining rows are duplicates.
    """
    base_dir = new_workspace(spark, "silver-deliveries")
    bronze = BRONZE_READINGS.read(spark, data_dir)
    replay = Replay.by_half_day(bronze, "ingestion_time", f"{base_dir}/bronze")
    silver = AppendTable(
        spark, f"{base_dir}/silver", SILVER_SCHEMA, by="ingestion_time"
    )

    watermarks = []
    with running(
        start_silver(Runner(base_dir, AS_SOON_AS_POSSIBLE), replay.stream(), silver)
    ) as query:
        watermark = None
        for half_day_index in replay.deliveries():
            watermarks.append(
                {
                    "delivery_start": EPOCH + half_day_index * HALF_DAY,
                    "watermark": watermark,
                }
            )
            query.processAllAvailable()
            watermark = get_silver_state_store(spark, Runner(base_dir)).memory.watermark
    deliveries = create_small_df(
        spark,
        watermarks,
        make_schema(delivery_start=TimestampType(), watermark=TimestampType()),
    )
    return _reconcile_row_counts(deliveries, bronze, silver.read())


def gold_late_drop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gold table from successive deliveries, applying the lateness limit.

    A late reading is still aggregated while its window is open. Once the watermark, which all vehicles share,
    passes the end of a window, the window is evicted from state and never updated again.
    """
    base_dir = new_workspace(spark, "gold-deliveries")
    replay = _replay_silver(spark, data_dir, base_dir)
    gold = GoldTables.combined(spark, f"{base_dir}/gold", "vehicle_metrics_5min")
    with running(
        start_gold(Runner(base_dir, AS_SOON_AS_POSSIBLE), replay.stream(), gold)
    ) as query:
        replay.feed([query])
    return gold.read()


def gold_update_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full values of the changed windows after each delivery, for consumers that upsert by key."""
    base_dir = new_workspace(spark, "gold-feed")
    replay = _replay_silver(spark, data_dir, base_dir)
    feed = AppendTable(spark, f"{base_dir}/feed", UPDATE_FEED_SCHEMA)
    with running(
        start_update_feed(
            Runner(base_dir, AS_SOON_AS_POSSIBLE), replay.stream(), feed, HALF_DAY
        )
    ) as query:
        replay.feed([query])
    return feed.read()


def hub_late_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline over successive deliveries, then backfill the readings dropped as late and repair gold.

    The resulting views match those of a run with no late messages.
    """
    base_dir = new_workspace(spark, "catch-up")
    replay = Replay.by_half_day(
        HUB_ENVELOPES.read(spark, data_dir), "enqueued_time", f"{base_dir}/hub"
    )
    pipeline = Pipeline(
        spark,
        Hub.files(replay.inbox.path),
        base_dir,
        schema=unique_schema_name("catch_up_drill"),
    )
    with pipeline.live() as queries:
        replay.feed(queries)
    pipeline.catch_up()
    return pipeline.views()


def _replay_silver(spark: SparkSession, data_dir: str, base_dir: str) -> Replay:
    columns = [
        "vehicle_id",
        "event_time",
        "speed_kmph",
        "engine_temp_c",
        "ingestion_time",
    ]
    return Replay.by_half_day(
        SILVER_READINGS.read(spark, data_dir).select(*columns),
        "ingestion_time",
        f"{base_dir}/silver",
    )


def _reconcile_row_counts(
    deliveries: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    delivery_start = floor_time("ingestion_time", HALF_DAY).alias("delivery_start")
    received = (
        skew_aware_join(
            bronze.where(is_valid()).select(delivery_start, "event_time"),
            deliveries,
            ["delivery_start"],
        )
        .groupBy("delivery_start")
        .agg(
            count("*").alias("valid_rows"),
            count_if(col("event_time") <= col("watermark")).alias("late_rows"),
        )
    )
    written = silver.groupBy(delivery_start).agg(count("*").alias("written_rows"))
    counts = (
        deliveries.join(received, "delivery_start", "left")
        .join(written, "delivery_start", "left")
        .fillna(0)
    )
    duplicate_count = (
        col("valid_rows") - col("late_rows") - col("written_rows")
    ).alias("repeated_rows")
    return counts.select(
        *deliveries.columns, "valid_rows", "late_rows", duplicate_count, "written_rows"
    )
