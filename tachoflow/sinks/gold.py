"""Gold tables: one per metric, each in its own directory under a common base path."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tachoflow.functions.time import HOUR
from tachoflow.operators.metrics import METRICS, Metric, combine_by_key
from tachoflow.schemas import GOLD_ALL_SCHEMA, WINDOW_KEY
from tachoflow.session import cached, run_concurrently
from tachoflow.sinks.snapshot import SnapshotTable


class GoldTables:
    """Tables with one row per vehicle and window, written together from the same windowed aggregates."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, SnapshotTable]):
        self.spark = spark
        self.tables = dict(tables)

    @classmethod
    def per_metric(
        cls,
        spark: SparkSession,
        base_path: str,
        metrics: Sequence[Metric] = METRICS,
        period: timedelta = HOUR,
    ) -> "GoldTables":
        """Build one table per metric. Merges rewrite whole periods, so use one period per window for very large fleets."""
        return cls._of(
            spark,
            base_path,
            {metric.table: metric.schema for metric in metrics},
            period,
        )

    @classmethod
    def combined(
        cls, spark: SparkSession, base_path: str, name: str, period: timedelta = HOUR
    ) -> "GoldTables":
        """Build a single table containing all metrics."""
        return cls._of(spark, base_path, {name: GOLD_ALL_SCHEMA}, period)

    @classmethod
    def _of(
        cls,
        spark: SparkSession,
        base_path: str,
        schemas: Mapping[str, StructType],
        period: timedelta,
    ) -> "GoldTables":
        tables = {
            name: SnapshotTable(
                spark, f"{base_path}/{name}", schema, by="window_start", span=period
            )
            for name, schema in schemas.items()
        }
        return cls(spark, tables)

    @property
    def metrics(self) -> list[Metric]:
        """The metrics stored across these tables."""
        columns = {
            name for table in self.tables.values() for name in table.schema.names
        }
        return [metric for metric in METRICS if metric.column in columns]

    def only(self, metric: Metric) -> "GoldTables":
        """Return a `GoldTables` containing only the given metric's table."""
        return GoldTables(self.spark, {metric.table: self.tables[metric.table]})

    def create(self) -> None:
        """Initialize the tables so they can be read by path even while empty."""
        run_concurrently(self.spark, SnapshotTable.create, list(self.tables.values()))

    def start_from(self, seed_dfs: Mapping[str, DataFrame]) -> None:
        """Seed each empty per-metric table from `seed_dfs`, which is keyed by metric name."""

        def seed_table(metric: Metric) -> None:
            if not self.tables[metric.table].locations():
                self.tables[metric.table].overwrite(seed_dfs[metric.column])

        run_concurrently(self.spark, seed_table, self.metrics)

    def merge(self, windows_df: DataFrame) -> set[str]:
        """Upsert complete window aggregates, replacing the stored values, and return the affected periods.

        The input is computed and its size estimated once for all tables. The merge is idempotent.
        """
        tables = list(self.tables.values())
        with cached(windows_df):
            period_sizes = tables[0].periods_of(windows_df)

            def merge_into(table: SnapshotTable) -> None:
                table.upsert(
                    windows_df.select(*table.schema.names), WINDOW_KEY, period_sizes
                )

            run_concurrently(self.spark, merge_into, tables)
        return set(period_sizes)

    def overwrite(self, windows_df: DataFrame) -> None:
        """Overwrite every table with the given window aggregates."""
        tables = list(self.tables.values())
        with cached(windows_df):
            run_concurrently(
                self.spark,
                lambda table: table.overwrite(windows_df.select(*table.schema.names)),
                tables,
            )

    def read(self) -> DataFrame:
        """Read the tables, combining them by window key if there is more than one."""
        dfs = run_concurrently(
            self.spark, SnapshotTable.read, list(self.tables.values())
        )
        return dfs[0] if len(dfs) == 1 else combine_by_key(dfs)
