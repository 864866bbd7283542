"""Gold layer: aggregate metrics per vehicle and event-time window."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count
from pyspark.sql.types import StructType

from tachoflow.functions.time import to_interval_string
from tachoflow.rules import DEFAULT_RULES
from tachoflow.schemas import (
    GOLD_COUNT_SCHEMA,
    GOLD_SPEED_SCHEMA,
    GOLD_TEMP_SCHEMA,
    WINDOW_KEY,
)


@dataclass(frozen=True)
class Metric:
    """Definition of a gold metric: its column name, aggregate expression, and output schema, table and view."""

    column: str
    aggregate: Callable[[], Column]
    schema: StructType
    table: str
    view: str


AVG_SPEED = Metric(
    column="avg_speed",
    aggregate=lambda: avg("speed_kmph"),
    schema=GOLD_SPEED_SCHEMA,
    table="vehicle_speed_5min",
    view="v_vehicle_speed_5min",
)
MAX_ENGINE_TEMP = Metric(
    column="max_engine_temp",
    aggregate=lambda: F.max("engine_temp_c"),
    schema=GOLD_TEMP_SCHEMA,
    table="vehicle_engine_temp_5min",
    view="v_vehicle_eng_temp",
)
EVENT_COUNT = Metric(
    column="event_count",
    aggregate=lambda: count("*"),
    schema=GOLD_COUNT_SCHEMA,
    table="vehicle_event_count_5min",
    view="v_vehicle_event_count_5min",
)

METRICS = (AVG_SPEED, MAX_ENGINE_TEMP, EVENT_COUNT)


def build_aggregates(metrics: Sequence[Metric] = METRICS) -> list[Column]:
    """Return each metric's aggregate expression, aliased to its column name."""
    return [metric.aggregate().alias(metric.column) for metric in metrics]


def aggregate_by_window(
    readings: DataFrame,
    aggregates: Sequence[Column],
    duration: timedelta = DEFAULT_RULES.window,
    slide: timedelta | None = None,
    keys: Sequence[str] = ("vehicle_id",),
) -> DataFrame:
    """Aggregate by key and epoch-aligned `event_time` window (start inclusive, end exclusive).

    Windows are tumbling by default; a `slide` shorter than `duration` gives sliding windows. The result contains the
    keys, `window_start`, `window_end` and the aggregates. All aggregates share one scan and one shuffle.
    """
    window = F.window(
        "event_time",
        to_interval_string(duration),
        to_interval_string(slide or duration),
    )
    grouped = readings.groupBy(*keys, window).agg(*aggregates)
    return grouped.select(
        *keys,
        grouped.window.start.alias("window_start"),
        grouped.window.end.alias("window_end"),
        *grouped.columns[len(keys) + 1 :],
    )


def combine_by_key(
    tables: Iterable[DataFrame], keys: Sequence[str] = WINDOW_KEY
) -> DataFrame:
    """Combine tables with one row per key into one wide table. A column is null where its table lacks the key.

    A union and aggregation needs one shuffle, whereas chained full outer joins need one per input.
    """
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    value_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(*[F.max(name).alias(name) for name in value_cols])
