"""Measure the silver and gold streams under real load, for cluster and state store sizing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tachoflow.schemas import SILVER_SCHEMA
from tachoflow.session import run_concurrently, new_workspace
from tachoflow.sinks.append import AppendTable
from tachoflow.sinks.gold import GoldTables
from tachoflow.sources.replay import Replay
from tachoflow.sources.tables import BRONZE_READINGS, SILVER_READINGS, StoredTable
from tachoflow.streaming.health import BATCH_HEALTH_SCHEMA, HealthLog
from tachoflow.streaming.layers import start_gold, start_silver
from tachoflow.streaming.runner import AS_SOON_AS_POSSIBLE, Runner, running


def stream_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record rows, duration, backlog, state size and watermark for every silver and gold micro-batch.

    Both streams replay their source in half-day deliveries by ingestion time. `backlog_rows` counts the rows
    still pending after a batch. Batches without input evict state after the watermark advances.
    """
    base_dir = new_workspace(spark, "health")
    runner = Runner(base_dir, AS_SOON_AS_POSSIBLE)
    report = AppendTable(spark, f"{base_dir}/health", BATCH_HEALTH_SCHEMA)

    def start_query(
        source: StoredTable, df: DataFrame, log: HealthLog
    ) -> StreamingQuery:
        if source is BRONZE_READINGS:
            return start_silver(
                runner,
                df,
                AppendTable(spark, f"{base_dir}/silver", SILVER_SCHEMA),
                listener=log.note_memory,
            )
        return start_gold(runner, df, GoldTables.per_metric(spark, f"{base_dir}/gold"))

    def record_stream_metrics(source: StoredTable) -> None:
        replay = Replay.by_half_day(
            source.read(spark, data_dir), "ingestion_time", f"{base_dir}/{source.name}"
        )
        log = HealthLog(spark)
        pending_counts = replay.rows_waiting()
        with running(start_query(source, replay.stream(), log)) as query:
            for delivery in replay.deliveries():
                del pending_counts[delivery]
                query.processAllAvailable()
                log.poll([query], backlog_rows=sum(pending_counts.values()))
        report.append(log.drain())

    run_concurrently(spark, record_stream_metrics, [BRONZE_READINGS, SILVER_READINGS])
    return report.read()
