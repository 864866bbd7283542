"""The schema exposed to reporting tools: a table and a view per gold metric, plus a combined view."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tachoflow.operators.metrics import METRICS, Metric
from tachoflow.schemas import WINDOW_KEY
from tachoflow.session import run_concurrently
from tachoflow.sinks.catalog import (
    create_schema,
    register_external_table,
    register_snapshot,
)

COMBINED_VIEW = "v_vehicle_metrics_5min"

# Minute boundaries crossed, not minutes elapsed: 00:00:59 to 00:05:00 gives 5.
WINDOW_MINUTES = "CAST(floor(unix_seconds(window_end) / 60) - floor(unix_seconds(window_start) / 60) AS INT)"


def unique_schema_name(prefix: str) -> str:
    """Generate a unique schema name so a drill does not overwrite the production reporting views."""
    return f"{prefix}_{uuid.uuid4().hex}"


class ReportingSchema:
    """A catalog schema, created if it does not exist. All operations are idempotent and move no data."""

    def __init__(
        self, spark: SparkSession, name: str = "gold", location: str | None = None
    ):
        self.spark = spark
        self.name = name
        create_schema(spark, name, location)

    def publish_folder(self, metric: Metric, path: str) -> None:
        """Register a metric's external table and view over a plain Parquet directory."""
        register_external_table(
            self.spark, self._qualified(metric.table), metric.schema, path
        )
        self._create_view(metric)

    def publish_gold(self, base_path: str, metrics: Sequence[Metric] = METRICS) -> None:
        """Register views over the streaming gold tables under `base_path`. They reflect each merge automatically."""

        def publish_metric(metric: Metric) -> None:
            register_snapshot(
                self.spark,
                self._qualified(metric.table),
                metric.schema,
                f"{base_path}/{metric.table}",
            )
            self._create_view(metric)

        run_concurrently(self.spark, publish_metric, metrics)

    def publish_combined(self) -> None:
        """Create a combined view that flags windows missing from any table. All metrics must be published first."""
        keys_sql = ", ".join(WINDOW_KEY)
        columns = [metric.column for metric in METRICS]

        def build_padded_select(metric: Metric) -> str:
            values_sql = ", ".join(
                name if name == metric.column else f"NULL AS {name}" for name in columns
            )
            return (
                f"SELECT {keys_sql}, {values_sql} FROM {self._qualified(metric.table)}"
            )

        aggs_sql = ", ".join(f"max({name}) AS {name}" for name in columns)
        union_sql = " UNION ALL ".join(map(build_padded_select, METRICS))
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self._qualified(COMBINED_VIEW)} AS
            SELECT {keys_sql}, {aggs_sql}, {WINDOW_MINUTES} AS window_minutes, count(*) = {len(METRICS)} AS is_complete
            FROM ({union_sql})
            GROUP BY {keys_sql}
            """)

    def read(self, view: str) -> DataFrame:
        """Read a view in this schema."""
        return self.spark.table(self._qualified(view))

    def drop_views(self) -> None:
        """Drop this schema's views from the catalog. DataFrames already created from them remain readable."""
        for view in (
            self.spark.sql(f"SHOW VIEWS IN {self.name}")
            .where("NOT isTemporary")
            .collect()
        ):
            self.spark.sql(f"DROP VIEW {self._qualified(view.viewName)}")

    def _create_view(self, metric: Metric) -> None:
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self._qualified(metric.view)} AS
            SELECT vehicle_id, {metric.column}, window_start, window_end, {WINDOW_MINUTES} AS window_minutes
            FROM {self._qualified(metric.table)}
            """)

    def _qualified(self, name: str) -> str:
        return f"{self.name}.{name}"
