"""End-to-end jobs from hub messages to the reporting views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tachoflow.operators.curate import to_silver
from tachoflow.operators.ingest import to_bronze
from tachoflow.operators.metrics import build_aggregates, aggregate_by_window
from tachoflow.session import new_workspace
from tachoflow.sinks.views import unique_schema_name
from tachoflow.sources.hub import Hub
from tachoflow.sources.replay import Replay
from tachoflow.sources.tables import HUB_ENVELOPES
from tachoflow.streaming.pipeline import Pipeline


def hub_to_views_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process all hub messages through bronze, silver and gold, and read the result from the three views.

    The job can start from empty storage. Rerunning in the same directory processes only new messages.
    """
    base_dir = work_dir or new_workspace(spark, "pipeline")
    pipeline = Pipeline(spark, Hub.files(HUB_ENVELOPES.path(data_dir)), base_dir)
    pipeline.run_once()
    return pipeline.views()


def all_layers_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze, silver and three gold streams concurrently, as in production, while messages arrive.

    Hub messages are replayed to the five running streams in half-day batches, so lateness thresholds apply
    from the second batch on. The streams do not terminate by themselves; they are stopped once they have
    caught up with the last batch, and the result is read from the views, which live in a dedicated schema.
    `Pipeline.run_forever` runs the same streams without stopping them.
    """
    base_dir = new_workspace(spark, "live")
    replay = Replay.by_half_day(
        HUB_ENVELOPES.read(spark, data_dir), "enqueued_time", f"{base_dir}/hub"
    )
    schema = unique_schema_name("live_drill")
    pipeline = Pipeline(
        spark,
        Hub.files(replay.inbox.path),
        base_dir,
        schema=schema,
        stream_per_metric=True,
    )
    with pipeline.live() as streams:
        replay.feed(streams)
    return pipeline.views()


def hub_to_gold_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold metrics directly from archived hub messages, without streams or intermediate tables.

    Applies the same transformations as the pipeline, so it can preview a rule change on historical messages.
    """
    bronze = to_bronze(HUB_ENVELOPES.read(spark, data_dir), clock=col("enqueued_time"))
    return aggregate_by_window(to_silver(bronze), build_aggregates())
