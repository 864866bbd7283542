"""End-to-end pipeline from the hub to the reporting views, stored under one base path."""

import operator
from collections.abc import Callable, Collection, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tachoflow.folder import PersistentOffset, Folder
from tachoflow.functions.time import HOUR, MINUTE, shift_time
from tachoflow.operators.curate import to_silver
from tachoflow.operators.ingest import BRONZE_WITH_HUB_METADATA
from tachoflow.operators.metrics import (
    METRICS,
    build_aggregates,
    aggregate_by_window,
    combine_by_key,
)
from tachoflow.operators.repair import (
    find_missing_readings,
    recompute_windows_with_missing,
)
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.schemas import SILVER_SCHEMA, WINDOW_KEY
from tachoflow.session import run_concurrently, materialize
from tachoflow.sinks.append import LOADS_PER_SEGMENT, AppendTable
from tachoflow.sinks.gold import GoldTables
from tachoflow.sinks.views import ReportingSchema
from tachoflow.sources.hub import Hub
from tachoflow.sources.tail import SegmentTail
from tachoflow.streaming.health import (
    BATCH_HEALTH_SCHEMA,
    HealthLog,
    get_batch_planned_time,
)
from tachoflow.streaming.layers import (
    SILVER_STREAM,
    gold_stream_name,
    get_silver_state_store,
    start_bronze,
    start_gold,
    start_silver,
)
from tachoflow.streaming.runner import AS_SOON_AS_POSSIBLE, Runner, running

# All rows in a bronze batch share one ingestion_time, so only the hub's enqueue time can order duplicates.
ARRIVAL_COLUMN = "enqueued_time"

LAYERS = ("bronze", "silver", "gold")


class PipelineStage(NamedTuple):
    """A stream's upstream table source (None when it reads from the hub) and the function that starts its query."""

    tail: SegmentTail | None
    start: Callable[[DataFrame], StreamingQuery]


@dataclass(frozen=True)
class Pipeline:
    """Runs the bronze, silver and gold streams, creating their tables and views if they do not exist.

    Layers exchange data through tables and have separate checkpoints, so each can fail and recover
    independently, and scheduled and continuous runs can alternate on the same base path.

    Attributes:
        hub: the message source; only required for the bronze layer.
        base: the root directory for `bronze`, `silver`, `gold`, `health` and `checkpoints`.
        schema: the catalog schema for the gold tables and their views.
        gold_period: the event-time range of one gold partition; a merge rewrites every partition it touches.
        stream_per_metric: run one gold stream per metric to isolate failures, at the cost of
            reading silver three times. The two modes use different checkpoints.
        layers: the layers that this application runs. Other applications can run the rest on the same base path,
            each on an independently sized cluster.
        max_clock_lead: readings timestamped more than this after their arrival stay in bronze. Without a limit,
            a single far-future timestamp advances the watermark and makes all subsequent valid readings late.
        segment_loads: the approximate maximum number of bronze or silver loads a batch lists, regardless of table size.
    """

    spark: SparkSession
    hub: Hub | None
    base: str
    rules: Rules = DEFAULT_RULES
    schema: str = "gold"
    gold_period: timedelta = HOUR
    stream_per_metric: bool = False
    layers: Collection[str] = LAYERS
    max_clock_lead: timedelta | None = None
    segment_loads: int = LOADS_PER_SEGMENT

    def __post_init__(self) -> None:
        if not self.layers or not set(self.layers) <= set(LAYERS):
            raise ValueError(f"layers must be some of {LAYERS}, not {self.layers}")
        if "bronze" in self.layers and self.hub is None:
            raise ValueError("the bronze layer needs a hub")

    @cached_property
    def bronze(self) -> AppendTable:
        """The bronze table. Each row includes its position in the hub."""
        return AppendTable(
            self.spark,
            f"{self.base}/bronze",
            BRONZE_WITH_HUB_METADATA,
            "ingestion_time",
            self.segment_loads,
        )

    @cached_property
    def silver(self) -> AppendTable:
        """The silver table."""
        return AppendTable(
            self.spark,
            f"{self.base}/silver",
            SILVER_SCHEMA,
            "ingestion_time",
            self.segment_loads,
        )

    @cached_property
    def gold(self) -> GoldTables:
        """The gold tables."""
        return GoldTables.per_metric(
            self.spark, f"{self.base}/gold", period=self.gold_period
        )

    @cached_property
    def health(self) -> AppendTable:
        """The table where `run_forever` records per-batch health metrics."""
        return AppendTable(
            self.spark, f"{self.base}/health", BATCH_HEALTH_SCHEMA, "started_at"
        )

    def run_once(self) -> None:
        """Process all available hub messages through every layer, then stop. A no-op if there are no new messages."""
        self._create_gold()
        self._take_available(HealthLog(self.spark))

    def catch_up(self) -> None:
        """Run once, then backfill silver with the readings dropped as late and recompute their gold windows.

        Only bronze loads added since the last catch-up are scanned. The streams must not run concurrently.
        Gold is updated first, so a retry after a failure between the two writes finds the same missing readings.
        """
        self._require_silver_and_gold()
        self.run_once()
        offset = PersistentOffset(self.spark, f"{self.base}/checkpoints/catch_up")
        if loads := self.bronze.loads(since=offset.read()):
            bronze = self._with_sound_clocks(self.bronze.read(loads))
            silver = self.silver.read()
            missing = materialize(
                find_missing_readings(silver, bronze, self.rules, ARRIVAL_COLUMN)
            )
            self.gold.merge(recompute_windows_with_missing(silver, missing, self.rules))
            self.silver.append(missing)
            offset.move_to(loads[-1].number + 1)

    def rebuild(self, bronze: DataFrame | None = None) -> None:
        """Fully refresh silver and gold from bronze using the current rules, including all late readings.

        The streams must be stopped during the rebuild and can resume afterwards. Gold checkpoints are archived so those
        streams start from scratch, since their open windows include the old silver rows. A failed run is safe to retry.

        Args:
            bronze: the source rows; defaults to the pipeline's own bronze table.
        """
        self._require_silver_and_gold()
        gold = self.gold
        checkpoints = Folder(self.spark, f"{self.base}/checkpoints")
        for table in gold.tables.values():
            table.check_layout()
        for name in (name for name in checkpoints.names() if name.startswith("gold_")):
            (checkpoints / name).move_to(checkpoints.fresh(f"_replaced/{name}-"))
        bronze = (
            self._with_sound_clocks(self.bronze.read()) if bronze is None else bronze
        )
        self.silver.overwrite(
            to_silver(
                bronze,
                self.rules,
                (
                    ARRIVAL_COLUMN
                    if ARRIVAL_COLUMN in bronze.columns
                    else "ingestion_time"
                ),
            )
        )
        silver = self.silver.read()
        state_store = get_silver_state_store(self.spark, Runner(self.base), self.rules)
        windows = aggregate_by_window(silver, build_aggregates(), self.rules.window)
        run_concurrently(
            self.spark,
            operator.call,
            [partial(gold.overwrite, windows), partial(state_store.start_over, silver)],
        )

    @contextmanager
    def live(
        self, trigger_interval: timedelta = AS_SOON_AS_POSSIBLE
    ) -> Iterator[list[StreamingQuery]]:
        """Run all streams concurrently until the context exits. Yield the queries in upstream-to-downstream order."""
        self._create_gold()
        with self._side_by_side(
            self._steps(Runner(self.base, trigger_interval))
        ) as queries:
            yield queries

    def run_forever(
        self,
        trigger_interval: timedelta = AS_SOON_AS_POSSIBLE,
        report_interval: timedelta = MINUTE,
    ) -> None:
        """Run continuously and record health metrics until any stream stops or fails, then stop the others.

        The streams restart whenever bronze or silver rolls over to a new segment, so they stop listing the old one.
        """
        self._create_gold()
        health_log = HealthLog(self.spark)
        while self._run_to_next_segment(
            self._steps(Runner(self.base, trigger_interval), health_log),
            health_log,
            report_interval,
        ):
            self._take_available(health_log)

    def publish(self) -> None:
        """Register the gold tables and their views in this session's catalog. The tables must already exist.

        The gold layer does this automatically; call it from reporting sessions that use a different metastore.
        One call is enough, as the views reflect all later merges.
        """
        reporting = self._reporting()
        reporting.publish_gold(f"{self.base}/gold")
        reporting.publish_combined()

    def views(self) -> DataFrame:
        """Return the current contents of the three reporting views, combined by window key."""
        view_dfs = run_concurrently(
            self.spark, self._reporting().read, [metric.view for metric in METRICS]
        )
        return combine_by_key(view_dfs).select(
            *WINDOW_KEY, *[metric.column for metric in METRICS], "window_minutes"
        )

    def _require_silver_and_gold(self) -> None:
        if not {"silver", "gold"} <= set(self.layers):
            raise ValueError(
                "this writes to both silver and gold, so it needs both layers"
            )

    def _with_sound_clocks(self, bronze: DataFrame) -> DataFrame:
        if self.max_clock_lead is None:
            return bronze
        return bronze.where(
            bronze.event_time <= shift_time(ARRIVAL_COLUMN, self.max_clock_lead)
        )

    def _reporting(self) -> ReportingSchema:
        return ReportingSchema(self.spark, self.schema, f"{self.base}/warehouse")

    def _create_gold(self) -> None:
        if "gold" in self.layers:
            self.gold.create()
            self.publish()

    def _steps(
        self, runner: Runner, health_log: HealthLog | None = None
    ) -> list[PipelineStage]:
        """Build the stages for the configured layers, in upstream-to-downstream order."""

        def start_silver_stage(bronze: DataFrame) -> StreamingQuery:
            listener = health_log and health_log.note_memory
            return start_silver(
                runner,
                self._with_sound_clocks(bronze),
                self.silver,
                self.rules,
                ARRIVAL_COLUMN,
                listener,
            )

        stages = []
        if "bronze" in self.layers:
            stages.append(
                PipelineStage(None, partial(start_bronze, runner, bronze=self.bronze))
            )
        if "silver" in self.layers:
            stages.append(
                PipelineStage(
                    SegmentTail(self.bronze, runner.checkpoint(SILVER_STREAM)),
                    start_silver_stage,
                )
            )
        if "gold" in self.layers:
            for gold in (
                map(self.gold.only, METRICS) if self.stream_per_metric else [self.gold]
            ):
                tail = SegmentTail(
                    self.silver, runner.checkpoint(gold_stream_name(gold))
                )
                stages.append(
                    PipelineStage(
                        tail, partial(start_gold, runner, gold=gold, rules=self.rules)
                    )
                )
        return stages

    def _take_available(self, health_log: HealthLog) -> None:
        for tail, start in self._steps(Runner(self.base), health_log):
            query = tail.catch_up(start) if tail else start(self.hub.stream(self.spark))
            query.awaitTermination()
            health_log.poll([query], backlog_rows=0)

    @contextmanager
    def _side_by_side(
        self, stages: list[PipelineStage]
    ) -> Iterator[list[StreamingQuery]]:
        with ExitStack() as stack:
            sources = (
                tail.stream() if tail else self.hub.stream(self.spark)
                for tail, _ in stages
            )
            yield [
                stack.enter_context(running(stage.start(df)))
                for stage, df in zip(stages, sources, strict=True)
            ]

    def _run_to_next_segment(
        self,
        stages: list[PipelineStage],
        health_log: HealthLog,
        report_interval: timedelta,
    ) -> bool:
        """Run the streams and record batch metrics. Return True on segment rollover, False if a stream stops first."""
        with self._side_by_side(stages) as queries:
            self.spark.streams.resetTerminated()
            while all(query.isActive for query in queries):
                if any(tail and tail.is_long() for tail, _ in stages):
                    return True
                self.spark.streams.awaitAnyTermination(report_interval.total_seconds())
                self.spark.streams.resetTerminated()
                for (tail, _), query in zip(stages, queries, strict=True):
                    # Read progress only once: a batch that completes during the count has a different backlog.
                    if reports := query.recentProgress:
                        health_log.note(
                            reports,
                            (
                                tail.rows_since(get_batch_planned_time(reports[-1]))
                                if tail
                                else None
                            ),
                        )
                self.health.append(health_log.drain())
            for query in queries:
                if error := query.exception():
                    raise error
        return False
