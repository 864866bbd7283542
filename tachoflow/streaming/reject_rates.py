"""Monitor the validation failure rate of each gateway.

Counts are accumulated in a table instead of Spark's state store, so late rows are always counted, memory
use stays bounded, and each batch rewrites only the daily partitions it touches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampType

from tachoflow.functions.time import floor_time, shift_time
from tachoflow.functions.validity import is_valid
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.schemas import make_schema
from tachoflow.sinks.snapshot import SnapshotTable
from tachoflow.streaming.runner import Runner

REJECT_COUNTS_SCHEMA = make_schema(
    producer_id=StringType(),
    window_start=TimestampType(),
    window_end=TimestampType(),
    row_count=LongType(),
    invalid_count=LongType(),
)


class RejectRates:
    """Tracks total and invalid row counts per gateway and ingestion-time window."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES):
        self._rules = rules
        self._counts = SnapshotTable(
            spark, path, REJECT_COUNTS_SCHEMA, by="window_start"
        )

    def start(self, runner: Runner, bronze: DataFrame) -> StreamingQuery:
        """Start a query that counts the total and invalid rows in a bronze stream."""
        flagged_rows = bronze.select(
            "producer_id", "ingestion_time", is_valid(self._rules).alias("is_valid")
        )
        return runner.to_batches(
            "reject_rate_alert_stream", flagged_rows, self._count, mode="append"
        )

    def alerts(self, min_rows: int = 10, max_reject_rate: float = 0.5) -> DataFrame:
        """Return the windows with at least `min_rows` rows and a reject rate above `max_reject_rate`."""
        rates = self._counts.read().withColumn(
            "invalid_share", col("invalid_count") / col("row_count")
        )
        return rates.where(
            (col("row_count") >= min_rows) & (col("invalid_share") > max_reject_rate)
        )

    def _count(self, flagged_rows: DataFrame, batch_key: str) -> None:
        start = floor_time("ingestion_time", self._rules.window)
        window_cols = [
            start.alias("window_start"),
            shift_time(start, self._rules.window).alias("window_end"),
        ]
        counts = flagged_rows.groupBy("producer_id", *window_cols).agg(
            count("*").alias("row_count"),
            count_if(~col("is_valid")).alias("invalid_count"),
        )
        # Summing is not idempotent, so pass the batch key to avoid double counting on replay.
        self._counts.merge(counts, _merge_counts, batch_key)


def _merge_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("row_count", "invalid_count")]
    return (
        new.unionByName(stored)
        .groupBy("producer_id", "window_start", "window_end")
        .agg(*sums)
    )
