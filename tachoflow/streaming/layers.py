"""The bronze, silver and gold streams. Each `start_*` function starts one and returns the running query."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tachoflow.functions.validity import is_valid
from tachoflow.operators.curate import derive_silver, dedup_order
from tachoflow.operators.ingest import to_bronze
from tachoflow.operators.metrics import build_aggregates
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.schemas import READING_KEY
from tachoflow.sinks.append import AppendTable
from tachoflow.sinks.gold import GoldTables
from tachoflow.streaming.arrivals import DedupStateStore, DedupStateListener
from tachoflow.streaming.lateness import aggregate_watermarked_windows
from tachoflow.streaming.runner import Runner

BRONZE_STREAM = "bronze_vehicle_stream"
SILVER_STREAM = "silver_vehicle_stream"
MERGED = "merged"


def start_bronze(
    runner: Runner, envelopes: DataFrame, bronze: AppendTable
) -> StreamingQuery:
    """Append one parsed, timestamped row per message, keeping the envelope columns that are in the table schema."""
    lineage_cols = [name for name in envelopes.columns if name in bronze.schema.names]
    return runner.to_batches(
        BRONZE_STREAM,
        to_bronze(envelopes, keep=lineage_cols),
        bronze.append,
        mode="append",
    )


def get_silver_state_store(
    spark: SparkSession, runner: Runner, rules: Rules = DEFAULT_RULES
) -> DedupStateStore:
    """Return the silver stream's deduplication state store, located in its checkpoint directory."""
    return DedupStateStore(
        spark, f"{runner.checkpoint(SILVER_STREAM)}/recent", rules.lateness
    )


def start_silver(
    runner: Runner,
    bronze: DataFrame,
    silver: AppendTable,
    rules: Rules = DEFAULT_RULES,
    arrival_col: str = "ingestion_time",
    listener: DedupStateListener | None = None,
) -> StreamingQuery:
    """Append valid readings, dropping late ones and keeping only the earliest duplicate by `arrival_col`.

    Deduplication state is updated from the written load, so a batch can be replayed after an interruption at any point.
    """
    state_store = get_silver_state_store(bronze.sparkSession, runner, rules)

    def write_batch(readings: DataFrame, batch_key: str) -> None:
        state_before = state_store.memory
        if load := silver.append(
            derive_silver(state_store.new_readings(readings, arrival_col), rules),
            batch_key,
        ):
            state_store.remember(silver.read([load]))
        if listener:
            listener(batch_key, state_before, state_store.memory)

    valid_readings = bronze.where(is_valid(rules)).select(
        *READING_KEY, *dedup_order(arrival_col)
    )
    return runner.to_batches(SILVER_STREAM, valid_readings, write_batch, mode="append")


def gold_stream_name(gold: GoldTables) -> str:
    """Return the name of the stream that writes to the given gold tables."""
    return "_".join(["gold", *[metric.column for metric in gold.metrics], "stream"])


def start_gold(
    runner: Runner,
    silver: DataFrame,
    gold: GoldTables,
    rules: Rules = DEFAULT_RULES,
    after_merge: Callable[[set[str]], None] | None = None,
    observed: Sequence[Column] = (),
) -> StreamingQuery:
    """Merge each batch's updated windows into the gold tables. All metrics share one scan, shuffle and state store.

    Batches contain each window's full value rather than a delta, so replays are idempotent.
    `after_merge` is called with the changed partitions before the batch is committed. The `observed`
    aggregates are computed over the batch's windows and appear in its progress report under `MERGED`.
    """

    def merge_batch(windows: DataFrame, _batch_key: str) -> None:
        changed_partitions = gold.merge(windows)
        if after_merge and changed_partitions:
            after_merge(changed_partitions)

    windows = aggregate_watermarked_windows(
        silver, build_aggregates(gold.metrics), rules.lateness, rules.window
    )
    if observed:
        windows = windows.observe(MERGED, *observed)
    return runner.to_batches(gold_stream_name(gold), windows, merge_batch)
