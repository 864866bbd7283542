"""Overheat alerts with hysteresis: raised after consecutive hot readings and cleared only by a cool one.

A per-vehicle stateful function would send all readings with the shared factory ID to one task. To avoid that skew,
each batch is evaluated on a time-sliced timeline, and a small table persists vehicle state between batches.
An out-of-order reading causes its vehicle to be reprocessed from the last cool reading before it.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from tachoflow.functions.time import DAY, HOUR, to_micros, period_start
from tachoflow.operators.skew import skew_aware_join, is_broadcastable
from tachoflow.operators.timeline import (
    Timeline,
    lead_row,
    max_preceding,
    lag_row,
    lag_row_where,
    sum_preceding,
)
from tachoflow.operators.upsert import upsert
from tachoflow.rules import DEFAULT_RULES
from tachoflow.schemas import READING_KEY, make_schema
from tachoflow.session import cached, materialize
from tachoflow.sinks.snapshot import SnapshotTable
from tachoflow.streaming.latest_state import FLEET_BUCKETS
from tachoflow.streaming.runner import Runner

ALERT_SCHEMA = make_schema(
    vehicle_id=StringType(),
    raised_at=TimestampType(),
    cleared_at=TimestampType(),
    reading_count=LongType(),
    peak_temp=DoubleType(),
)

ALERT_KEY = ["vehicle_id", "raised_at"]

TEMPERATURE_SCHEMA = make_schema(
    vehicle_id=StringType(), event_time=TimestampType(), engine_temp_c=DoubleType()
)

VEHICLE_STATE_SCHEMA = make_schema(
    vehicle_id=StringType(),
    first_event_time=TimestampType(),
    last_event_time=TimestampType(),
    hot_streak=LongType(),
    open_alert=make_schema(
        raised_at=TimestampType(), reading_count=LongType(), peak_temp=DoubleType()
    ),
)


@dataclass(frozen=True)
class AlertRule:
    """Raise an alert at `streak` consecutive readings >= `hot_from`; clear it at the first reading < `cool_below`."""

    hot_from: float = DEFAULT_RULES.hot_from
    cool_below: float = 95
    streak: int = 3


DEFAULT_ALERT_RULE = AlertRule()


class OverheatAlerts:
    """Maintains the alerts table, along with the temperature history and per-vehicle state used to compute it."""

    def __init__(
        self, spark: SparkSession, path: str, rule: AlertRule = DEFAULT_ALERT_RULE
    ):
        self._rule = rule
        self._alerts = SnapshotTable(
            spark, f"{path}/alerts", ALERT_SCHEMA, by="raised_at"
        )
        self._temperatures = SnapshotTable(
            spark,
            f"{path}/temperatures",
            TEMPERATURE_SCHEMA,
            by="event_time",
            span=HOUR,
        )
        self._vehicles = SnapshotTable(
            spark,
            f"{path}/vehicles",
            VEHICLE_STATE_SCHEMA,
            by="vehicle_id",
            span=FLEET_BUCKETS,
        )

    def start(self, runner: Runner, silver: DataFrame) -> StreamingQuery:
        """Start a query that updates the alerts from a silver stream."""
        readings = silver.select(*TEMPERATURE_SCHEMA.names)
        return runner.to_batches(
            "overheat_alert_stream",
            readings,
            lambda df, _batch_key: self.take(df),
            mode="append",
        )

    def take(self, readings: DataFrame) -> None:
        """Process a batch of readings. This is idempotent, and the resulting alerts do not depend on batch order.

        State is written last, so a retry after a failure at any point recomputes the same alerts.
        """
        with cached(readings):
            self._temperatures.upsert(readings, READING_KEY)
            batch_start_times = readings.groupBy("vehicle_id").agg(
                F.min("event_time").alias("since")
            )
            stored_states = self._vehicles.read(self._vehicles.periods_of(readings))
            states = materialize(
                skew_aware_join(
                    stored_states, batch_start_times, ["vehicle_id"], "inner"
                )
            )
            is_out_of_order = col("since") <= col("last_event_time")
            pending = skew_aware_join(readings, states, ["vehicle_id"]).where(
                ~is_out_of_order.eqNullSafe(True)
            )
            restart_points, history = self._look_back(states.where(is_out_of_order))
            if restart_points is not None:
                replayed = skew_aware_join(
                    history, restart_points, ["vehicle_id"], "inner"
                ).where(_is_after_restart("event_time"))
                pending = pending.unionByName(replayed, allowMissingColumns=True)
            intervals = materialize(
                _aggregate_alert_intervals(_follow(pending, self._rule))
            )
            start_times = batch_start_times.union(
                states.select("vehicle_id", "first_event_time")
            )
            first_event_times = start_times.groupBy("vehicle_id").agg(
                F.min("since").alias("first_event_time")
            )
            new_states = materialize(
                _final_state(intervals).join(first_event_times, "vehicle_id")
            )
        self._merge_alerts(
            intervals.where(col("raised_at").isNotNull()).select(*ALERT_SCHEMA.names),
            restart_points,
        )
        self._vehicles.upsert(new_states, ["vehicle_id"])

    def read(self) -> DataFrame:
        """Return one row per alert. `cleared_at` is null while the alert is open."""
        return self._alerts.read()

    def _look_back(
        self, late_vehicles: DataFrame
    ) -> tuple[DataFrame, DataFrame] | tuple[None, None]:
        """Return each vehicle's `restart` (its last cool reading before `since`) and the temperature history to replay.

        A cool reading clears any open alert and resets the streak. The lookback starts at one hour and grows
        until it covers either such a reading or the first-ever reading of every vehicle.
        """
        earliest_micros = late_vehicles.agg(F.min(unix_micros("since"))).first()[0]
        lookback_micros = to_micros(HOUR)
        if earliest_micros is None:
            return None, None
        while True:
            history = self._temperatures.read(
                _periods_ending_after(
                    self._temperatures, earliest_micros - lookback_micros, HOUR
                )
            )
            cool_readings = history.where(col("engine_temp_c") < self._rule.cool_below)
            candidates = skew_aware_join(
                cool_readings,
                late_vehicles.select("vehicle_id", "since"),
                ["vehicle_id"],
                "inner",
            )
            last_cool_times = (
                candidates.where("event_time < since")
                .groupBy("vehicle_id")
                .agg(F.max("event_time").alias("restart"))
            )
            restart_points = materialize(
                late_vehicles.join(last_cool_times, "vehicle_id", "left")
            )
            unmatched_start_micros = (
                restart_points.where("restart IS NULL")
                .agg(F.min(unix_micros("first_event_time")))
                .first()[0]
            )
            if (
                unmatched_start_micros is None
                or unmatched_start_micros >= earliest_micros - lookback_micros
            ):
                return (
                    restart_points.select(
                        "vehicle_id", "restart", lit(True).alias("restarts")
                    ),
                    history,
                )
            lookback_micros *= 8

    def _merge_alerts(
        self, alerts: DataFrame, restart_points: DataFrame | None
    ) -> None:
        """Atomically delete the alerts raised after each vehicle's restart point and upsert the new alerts."""
        if restart_points is None:
            self._alerts.upsert(alerts, ALERT_KEY)
            return

        def replace_stale_alerts(stored: DataFrame) -> DataFrame:
            is_stale = col("restarts") & _is_after_restart("raised_at")
            retained = skew_aware_join(stored, restart_points, ["vehicle_id"]).where(
                ~is_stale.eqNullSafe(True)
            )
            return upsert(
                retained.select(*ALERT_SCHEMA.names),
                alerts,
                ALERT_KEY,
                is_broadcastable(alerts),
            )

        earliest_micros = restart_points.agg(
            F.min(coalesce(unix_micros("restart"), lit(-(2**63))))
        ).first()[0]
        self._alerts.rewrite(
            {
                *_periods_ending_after(self._alerts, earliest_micros, DAY),
                *self._alerts.periods_of(alerts),
            },
            replace_stale_alerts,
        )


def _periods_ending_after(
    table: SnapshotTable, cutoff_micros: int, partition_duration: timedelta
) -> set[str]:
    """Return the table's time partitions that end after the cutoff, given in epoch microseconds."""
    return {
        period
        for period in table.locations()
        if period_start(period) + to_micros(partition_duration) > cutoff_micros
    }


def _is_after_restart(time_col: str) -> Column:
    return col("restart").isNull() | (col(time_col) > col("restart"))


def _follow(readings: DataFrame, rule: AlertRule) -> DataFrame:
    """Flag whether an alert is open before (`was_open`) and after (`is_open`) each reading, given its vehicle state.

    `cooled_at` is the time of the previous cool reading and is used to group readings by alert.
    """
    temp = col("engine_temp_c")
    is_hot = temp >= rule.hot_from
    is_cool = temp < rule.cool_below
    # Most readings are cool with two cool neighbors. They cannot affect alerts, so drop them after the first pass.
    is_redundant = is_cool & col("before.is_cool") & col("after.is_cool")
    # To continue a streak from stored state, treat it as starting `hot_streak` rows before the first reading.
    streak = when(
        is_hot, col("place") - coalesce("broken_at", -1 - zeroifnull("hot_streak"))
    ).otherwise(0)
    transition = col("switch")
    return (
        Timeline.by_vehicle(readings.withColumn("is_cool", is_cool))
        .look(
            before=lag_row("is_cool"),
            after=lead_row("is_cool"),
            place=sum_preceding(lit(1)),
        )
        .where(~is_redundant.eqNullSafe(True))
        .select("engine_temp_c", "place", "hot_streak", "open_alert")
        .settled()
        .look(
            broken_at=max_preceding(when(~is_hot, col("place"))),
            cooled_at=max_preceding(when(is_cool, col("event_time"))),
        )
        .with_columns(streak=streak)
        .with_columns(
            switch=when(is_cool, False).when(col("streak") >= rule.streak, True)
        )
        .look(earlier=lag_row_where(transition.isNotNull(), "switch"))
        .with_columns(
            was_open=coalesce("earlier.switch", col("open_alert").isNotNull())
        )
        .with_columns(is_open=coalesce(transition, "was_open"))
        .rows
    )


def _aggregate_alert_intervals(flagged_readings: DataFrame) -> DataFrame:
    """Return one row per alert, plus one row per vehicle with a null `raised_at` for readings outside any alert."""
    event_time = col("event_time")
    is_open = col("is_open")
    alert_group = when(col("was_open") | is_open, struct("cooled_at"))
    prior_alert = when(col("cooled_at").isNull(), col("open_alert"))
    return flagged_readings.groupBy("vehicle_id", alert_group.alias("alert")).agg(
        F.min(coalesce(prior_alert["raised_at"], when(is_open, event_time))).alias(
            "raised_at"
        ),
        F.max(when(~is_open, event_time)).alias("cleared_at"),
        (count_if(is_open) + zeroifnull(F.max(prior_alert["reading_count"]))).alias(
            "reading_count"
        ),
        F.max(
            greatest(prior_alert["peak_temp"], when(is_open, col("engine_temp_c")))
        ).alias("peak_temp"),
        F.max(event_time).alias("last_event_time"),
        max_by("streak", event_time).alias("hot_streak"),
    )


def _final_state(intervals: DataFrame) -> DataFrame:
    open_alert = when(
        col("cleared_at").isNull(), struct("raised_at", "reading_count", "peak_temp")
    )
    return intervals.groupBy("vehicle_id").agg(
        F.max("last_event_time").alias("last_event_time"),
        max_by("hot_streak", "last_event_time").alias("hot_streak"),
        F.max(open_alert)
        .cast(VEHICLE_STATE_SCHEMA["open_alert"].dataType)
        .alias("open_alert"),
    )
