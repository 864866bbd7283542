"""Detect outages in which a gateway stops sending data.

A table stores each gateway's activity spans and the gap after each one. Every row counts as a heartbeat,
and merging a batch of heartbeats into the spans is idempotent and order-independent. The current time is
the latest ingestion time across all rows, so an ongoing outage is detected from other gateways' traffic.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampType

from tachoflow.functions.time import (
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    period_label,
    period_index,
)
from tachoflow.schemas import make_schema
from tachoflow.session import cached
from tachoflow.sinks.snapshot import SnapshotTable
from tachoflow.streaming.runner import Runner

# silent_sec is null for a gateway's latest span until the timeout is exceeded.
ACTIVITY_SPAN_SCHEMA = make_schema(
    producer_id=StringType(),
    active_from=TimestampType(),
    silent_from=TimestampType(),
    resumed_at=TimestampType(),
    silent_sec=LongType(),
)


class GatewayOutages:
    """Tracks the intervals in which a gateway sent no data for longer than `timeout`."""

    def __init__(
        self, spark: SparkSession, path: str, timeout: timedelta = timedelta(minutes=10)
    ):
        self._patience = timeout
        self._spans = SnapshotTable(spark, path, ACTIVITY_SPAN_SCHEMA, by="resumed_at")

    def start(self, runner: Runner, bronze: DataFrame) -> StreamingQuery:
        """Start a query that treats every bronze row, valid or not, as a heartbeat from its gateway."""
        heartbeats = bronze.select("producer_id", "ingestion_time")
        return runner.to_batches(
            "producer_silence_stream",
            heartbeats,
            lambda df, _batch_key: self.take(df),
            mode="append",
        )

    def take(self, heartbeats: DataFrame) -> None:
        """Merge a batch of heartbeats into the activity span table."""
        # An outage cannot fit in one timeout-sized bucket, so only each bucket's first and last heartbeat matter.
        spans = heartbeats.groupBy(
            "producer_id",
            period_index("ingestion_time", self._patience).alias("period"),
        ).agg(
            F.min("ingestion_time").alias("active_from"),
            F.max("ingestion_time").alias("silent_from"),
        )
        with cached(spans.drop("period")) as new_spans:
            first_day = new_spans.select(period_label(F.min("active_from"))).first()[0]
            # A heartbeat only affects outages that end after it. Ongoing outages have no date and sort after all days.
            affected_days = {day for day in self._spans.locations() if day >= first_day}
            self._spans.rewrite(
                affected_days,
                lambda stored: self._join_spans(
                    new_spans.unionByName(stored.select(*new_spans.columns))
                ),
            )

    def read(self) -> DataFrame:
        """Return one row per outage. `resumed_at` is null while the outage is ongoing."""
        outages = self._spans.read().where(
            col("producer_id").isNotNull() & col("silent_sec").isNotNull()
        )
        return outages.drop("active_from")

    def _join_spans(self, spans: DataFrame) -> DataFrame:
        """Merge spans not separated by an outage. The input has at most two spans per gateway and timeout interval."""
        timeout_micros = to_micros(self._patience)
        gateway_window = Window.partitionBy("producer_id").orderBy(
            "active_from", "silent_from"
        )
        last_heartbeat = F.max("silent_from").over(
            gateway_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged_spans = (
            spans.withColumn(
                "ends_silence",
                micros_between(last_heartbeat, "active_from") > timeout_micros,
            )
            .withColumn("span", count_if("ends_silence").over(gateway_window))
            .groupBy("producer_id", "span")
            .agg(
                F.min("active_from").alias("active_from"),
                F.max("silent_from").alias("silent_from"),
            )
            .withColumn("resumed_at", lead("active_from").over(gateway_window))
        )
        latest_ingestion_time = spans.select(F.max("silent_from")).scalar()
        gap_micros = micros_between(
            "silent_from", coalesce("resumed_at", latest_ingestion_time)
        )
        return merged_spans.withColumn(
            "silent_sec",
            when(gap_micros > timeout_micros, floor_div(gap_micros, to_micros(SECOND))),
        ).drop("span")
