"""Skew-aware window functions that avoid sending all rows of a key to one task.

`Window.partitionBy("vehicle_id")` sorts all of a vehicle's rows in one task, and the factory default id shared
by reset trackers can account for much of a table. `Timeline` splits such hot keys into consecutive slices.
Window functions run within each slice, and state from other slices is carried in via one summary row per slice.
The result is identical to that of a regular window, regardless of the slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tachoflow.functions.time import (
    DAY,
    HOUR,
    floor_div,
    to_micros,
    micros_between,
    period_index,
)
from tachoflow.operators.skew import (
    Crowds,
    get_skew_threshold,
    skew_aware_join,
    translate,
)
from tachoflow.session import materialize

SLICE_COLUMN = "_slice"

# Spark buffers up to this many rows per window partition in a plain array; larger partitions are slower.
WINDOW_BUFFER_ROWS = 4096

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated slice by slice.

    Attributes:
        value: the input expression for each row.
        along: applies the window function, both to the rows of a slice and to the slice summaries of a key.
        summary: given the order column, returns the aggregate that reduces a slice to a single input value.
        combine: merges the within-slice result with the result carried in from other slices.
    """

    value: Column
    along: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def lag_row(*columns: str) -> SlicedWindowFunction:
    """Return `columns` from the previous row as a struct, or null for a key's first row."""
    return SlicedWindowFunction(
        struct(*columns),
        along=lambda values, window: lag(values).over(window),
        summary=lambda order_col: _pick_row_by(max_by, order_col, columns),
    )


def lead_row(*columns: str) -> SlicedWindowFunction:
    """Return `columns` from the next row as a struct, or null for a key's last row."""
    return SlicedWindowFunction(
        struct(*columns),
        along=lambda values, window: lead(values).over(window),
        summary=lambda order_col: _pick_row_by(min_by, order_col, columns),
    )


def lag_row_where(condition: Column, *columns: str) -> SlicedWindowFunction:
    """Return `columns` from the last preceding row matching `condition` as a struct, or null if none matches."""
    return SlicedWindowFunction(
        when(condition, struct(*columns)),
        along=lambda values, window: last(values, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda order_col: when(
            bool_or(condition),
            _pick_row_by(max_by, when(condition, order_col), columns),
        ),
    )


def max_preceding(value: Column) -> SlicedWindowFunction:
    """Return the maximum over all preceding rows, or null if there are none."""
    return SlicedWindowFunction(
        value,
        along=lambda values, window: F.max(values).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda _order_col: F.max(value),
        combine=greatest,
    )


def sum_preceding(value: Column) -> SlicedWindowFunction:
    """Return the sum over all preceding rows, or 0 if there are none."""
    return SlicedWindowFunction(
        value,
        along=lambda values, window: F.sum(values).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=lambda _order_col: F.sum(value),
        combine=_null_safe_add,
    )


def count_following() -> SlicedWindowFunction:
    """Return the number of following rows."""

    def sum_following(counts: Column, window: WindowSpec) -> Column:
        # Subtract the running sum from the total: Spark would recompute an unbounded following frame for every row.
        return F.sum(counts).over(window.rowsBetween(*_UNBOUNDED_FRAME)) - F.sum(
            counts
        ).over(window.rowsBetween(*_CUMULATIVE_FRAME))

    return SlicedWindowFunction(
        lit(1),
        sum_following,
        summary=lambda _order_col: count("*"),
        combine=_null_safe_add,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered by one column, which must be non-null and unique within a key.

    Attributes:
        sliced: the rows with their slice id, which is null for keys that are not split.
        is_cut: whether any key is split into slices. If not, `look` evaluates regular window functions.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: str
    is_cut: bool = True

    @classmethod
    def by_vehicle(
        cls, readings: DataFrame, order_col: str = "event_time", widest: timedelta = DAY
    ) -> "Timeline":
        """Order each vehicle's rows by a timestamp. Only hot keys are split, into slices no longer than `widest`."""
        slice_bits = _compute_slice_bits(readings, order_col, widest)
        slice_id = call_function(
            "shiftright",
            unix_micros(order_col),
            translate(col("vehicle_id"), slice_bits),
        )
        return cls(
            readings.withColumn(SLICE_COLUMN, slice_id),
            ["vehicle_id"],
            order_col,
            is_cut=bool(slice_bits),
        )

    @classmethod
    def in_blocks(
        cls, df: DataFrame, keys: Sequence[str], order_col: str
    ) -> "Timeline":
        """Slice by fixed ranges of an integer column. Values are unique, so the range bounds the slice size."""
        return cls(
            df.withColumn(
                SLICE_COLUMN,
                floor_div(col(order_col), get_skew_threshold(df.sparkSession)),
            ),
            keys,
            order_col,
        )

    @classmethod
    def in_periods(
        cls, df: DataFrame, keys: Sequence[str], order_col: str, interval: timedelta
    ) -> "Timeline":
        """Order rows by a timestamp and start a new slice at every multiple of `interval`."""
        return cls(
            df.withColumn(SLICE_COLUMN, period_index(order_col, interval)),
            keys,
            order_col,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, without the slice id."""
        return self.sliced.drop(SLICE_COLUMN)

    def where(self, condition: Column) -> "Timeline":
        """Filter rows by `condition`. Subsequent window functions see only the remaining rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def select(self, *columns: str | Column) -> "Timeline":
        """Select the key and order columns, followed by `columns`."""
        return replace(
            self,
            sliced=self.sliced.select(*self.keys, self.order, SLICE_COLUMN, *columns),
        )

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add columns computed from row-level expressions."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def split_by(self, key: str, lookup_df: DataFrame, on: Sequence[str]) -> "Timeline":
        """Inner join `lookup_df` and add its `key` column to the partition keys."""
        return replace(
            self,
            sliced=skew_aware_join(self.sliced, lookup_df, on, "inner"),
            keys=[*self.keys, key],
        )

    def with_facts(self, lookup_df: DataFrame, on: Sequence[str]) -> "Timeline":
        """Left join `lookup_df`, which must have at most one row per join key. Unmatched rows get nulls."""
        return replace(self, sliced=skew_aware_join(self.sliced, lookup_df, on))

    def settled(self) -> "Timeline":
        """Materialize if any key is split. `look` then reads its input twice, so each chained call doubles the work."""
        return replace(self, sliced=materialize(self.sliced)) if self.is_cut else self

    def look(self, **window_funcs: SlicedWindowFunction) -> "Timeline":
        """Add one column per window function. All functions share a single shuffle and sort."""
        slice_window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(self.order)
        in_slice = {
            name: func.along(func.value, slice_window)
            for name, func in window_funcs.items()
        }
        if self.is_cut:
            # A shuffle hash join on the window's partition keys avoids a second shuffle.
            df = self.sliced.join(
                self._carried(window_funcs).hint("shuffle_hash"),
                [*self.keys, SLICE_COLUMN],
                "left",
            )
            carried = col("_carried")
            results = {
                name: func.combine(in_slice[name], carried[name])
                for name, func in window_funcs.items()
            }
        else:
            df = self.sliced
            results = {
                name: func.combine(in_slice[name], lit(None))
                for name, func in window_funcs.items()
            }
        return replace(self, sliced=df.withColumns(results).drop("_carried"))

    def _carried(self, window_funcs: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute the values carried into each slice from the other slices of the same key."""
        summaries = (
            self.sliced.where(col(SLICE_COLUMN).isNotNull())
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                *[
                    func.summary(col(self.order)).alias(name)
                    for name, func in window_funcs.items()
                ]
            )
        )
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        carried_cols = [
            func.along(col(name), key_window).alias(name)
            for name, func in window_funcs.items()
        ]
        return summaries.select(
            *self.keys, SLICE_COLUMN, struct(*carried_cols).alias("_carried")
        )


def with_sessions(
    readings: DataFrame, max_gap: timedelta, **window_funcs: SlicedWindowFunction
) -> DataFrame:
    """Add `session_start`, the time of the vehicle's first reading after its last gap longer than `max_gap`.

    Slices are no longer than `max_gap`, so all rows of a slice belong to one session. Any additional window
    functions are evaluated in the same pass and are not limited by session boundaries.
    """
    time = col("event_time")

    def get_session_start(time_range: Column, window: WindowSpec) -> Column:
        gap = micros_between(lag(time_range["last"]).over(window), time_range["first"])
        starts = when(gap.isNull() | (gap > to_micros(max_gap)), time_range["first"])
        return F.max(starts).over(window.rowsBetween(*_CUMULATIVE_FRAME))

    session_start = SlicedWindowFunction(
        struct(time.alias("first"), time.alias("last")),
        get_session_start,
        summary=lambda _order_col: struct(
            F.min(time).alias("first"), F.max(time).alias("last")
        ),
        combine=lambda inside, carried: coalesce(carried, inside),
    )
    return (
        Timeline.by_vehicle(readings, widest=max_gap)
        .look(session_start=session_start, **window_funcs)
        .rows
    )


def _pick_row_by(
    agg_func: Callable[[str, Column], Column], order_col: Column, columns: Sequence[str]
) -> Column:
    """Aggregate to one row's values. Going column by column lets numeric types use hash aggregation without a sort."""
    return struct(*[agg_func(name, order_col).alias(name) for name in columns])


def _null_safe_add(inside: Column, carried: Column) -> Column:
    return zeroifnull(inside) + zeroifnull(carried)


def _compute_slice_bits(
    readings: DataFrame, time_col: str, widest: timedelta
) -> dict[str, int]:
    """Map each hot vehicle id (at most a few per task) to `bits`, for a slice width of 2**bits microseconds.

    The width is based on the vehicle's densest hour. For very large keys the slice size grows to the square root
    of the row count, so the task that scans all slice summaries handles about as many rows as one slice holds.
    """
    skew = Crowds.find(readings, ["vehicle_id"])
    if not skew.sizes:
        return {}
    target_rows = min(get_skew_threshold(readings.sparkSession), WINDOW_BUFFER_ROWS)
    row_count = col("rows")
    span = when(row_count > target_rows, micros_between("first", "last") + 1).otherwise(
        to_micros(HOUR)
    )
    hot_vehicles = (
        readings.where(skew.has_row())
        .groupBy("vehicle_id", period_index(time_col, HOUR))
        .agg(
            count("*").alias("rows"),
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
        )
        .groupBy("vehicle_id")
        .agg(F.sum(row_count).alias("rows"), F.min(span / row_count).alias("spacing"))
        .where(row_count > skew.limit)
    )
    return {
        vehicle_id: min(
            ceil(spacing * max(target_rows, isqrt(size))), max(to_micros(widest), 1)
        ).bit_length()
        - 1
        for vehicle_id, size, spacing in hot_vehicles.collect()
    }
