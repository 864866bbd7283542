"""Restart drills: each layer is stopped halfway through a table and must end as if it had not been."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, unix_micros
from pyspark.sql.types import IntegerType

from tachoflow.functions.time import DAY, period_index
from tachoflow.operators.ingest import BRONZE_WITH_HUB_METADATA
from tachoflow.operators.metrics import aggregate_by_window
from tachoflow.schemas import SILVER_SCHEMA, column_types, make_schema
from tachoflow.session import new_workspace
from tachoflow.sinks.append import AppendTable
from tachoflow.sinks.gold import GoldTables
from tachoflow.sources.hub import Hub
from tachoflow.sources.replay import Replay
from tachoflow.sources.tables import BRONZE_READINGS, HUB_ENVELOPES, SILVER_READINGS
from tachoflow.streaming.layers import start_bronze, start_gold, start_silver
from tachoflow.streaming.runner import Runner

BRONZE_BY_RUN_SCHEMA = make_schema(
    **column_types(BRONZE_WITH_HUB_METADATA), run_number=IntegerType()
)


class PlannedStop(Exception):
    """Ends a stream on purpose between a merge and the recording of its progress."""


def bronze_restart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and restart ingestion, and list every bronze row with the run that wrote it.

    The first run sees the messages of the first half of the hub's time span. The restart finds all of
    them in the hub and, by its checkpoint, reads only the rest. Gaps in the sequence stop neither.
    """
    base = new_workspace(spark, "bronze-restart")
    envelopes = HUB_ENVELOPES.read(spark, data_dir)
    enqueued = unix_micros("enqueued_time")
    twice_the_midpoint = envelopes.select(F.min(enqueued) + F.max(enqueued)).scalar()
    replay = Replay.in_two(envelopes, 2 * enqueued < twice_the_midpoint, f"{base}/hub")

    bronze = AppendTable(
        spark, f"{base}/bronze", BRONZE_BY_RUN_SCHEMA, by="ingestion_time"
    )
    for run_number in replay.deliveries():
        messages = (
            Hub.files(replay.inbox.path)
            .stream(spark)
            .withColumn("run_number", lit(run_number))
        )
        start_bronze(Runner(base), messages, bronze).awaitTermination()
    return bronze.read().select(
        "hub_partition", "sequence_number", "run_number", "vehicle_id", "event_time"
    )


def silver_restart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the silver job before the last day of loading, restart it, and list the readings it wrote.

    The restart keeps the first run's watermark and its memory of readings, so it drops what is late by
    then and writes no reading a second time.
    """
    base = new_workspace(spark, "silver-restart")
    bronze = BRONZE_READINGS.read(spark, data_dir)
    load_day = period_index("ingestion_time", DAY)
    replay = Replay.in_two(
        bronze, load_day < bronze.select(F.max(load_day)).scalar(), f"{base}/bronze"
    )

    silver = AppendTable(spark, f"{base}/silver", SILVER_SCHEMA, by="ingestion_time")
    for _ in replay.deliveries():
        start_silver(Runner(base), replay.stream(), silver).awaitTermination()
    return silver.read().select(
        "vehicle_id", "event_time", "speed_kmph", "engine_temp_c", "ingestion_time"
    )


def gold_restart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the gold job between a merge and its checkpoint, restart it, and show the three tables.

    The stop falls inside an open window. The restart repeats the unrecorded merge, which changes nothing,
    and then continues that window, so the tables equal those of an uninterrupted run.
    """
    base = new_workspace(spark, "gold-restart")
    silver = SILVER_READINGS.read(spark, data_dir).select(
        "vehicle_id", "event_time", "speed_kmph", "engine_temp_c"
    )
    replay = Replay.in_two(
        silver, col("event_time") < _busiest_window_cutoff(silver), f"{base}/silver"
    )

    gold = GoldTables.per_metric(spark, f"{base}/gold")
    for run_number in replay.deliveries():
        if run_number == 1:
            _run_until_injected_failure(Runner(base), replay.stream(), gold)
        else:
            start_gold(Runner(base), replay.stream(), gold).awaitTermination()
    return gold.read()


def _busiest_window_cutoff(silver: DataFrame) -> Column:
    """The time of the last reading in the vehicle window with most readings; the others lie before it."""
    windows = aggregate_by_window(
        silver, [count("*").alias("readings"), F.max("event_time").alias("last")]
    )
    return windows.select(F.max(struct("readings", "last"))["last"]).scalar()


def _run_until_injected_failure(
    runner: Runner, silver: DataFrame, gold: GoldTables
) -> None:
    def stop(_periods: set[str]) -> None:
        raise PlannedStop

    try:
        start_gold(runner, silver, gold, after_merge=stop).awaitTermination()
    except StreamingQueryException as failure:
        if PlannedStop.__name__ not in str(failure):
            raise
