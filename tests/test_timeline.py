"""Test sliced timelines against pure Python reference implementations and check slice sizes."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, when

from tachoflow.operators import timeline as t
from tachoflow.operators.skew import HOT_KEY_ROWS_SETTING
from tachoflow.plans.vehicles.fuel import smooth_fuel_levels
from tachoflow.session import scoped_settings
from tests.compare import assert_rows_equal
from tests.samples import FACTORY_ID, at, make_silver_row, make_silver_df

GAP_THRESHOLD = timedelta(minutes=10)


@pytest.fixture(params=["100000", "1", "7"], ids=["whole", "row by row", "in slices"])
def any_cut(spark, request):
    settings = {
        HOT_KEY_ROWS_SETTING: request.param,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "9",
    }
    with scoped_settings(spark, settings):
        yield


def generate_time_series(**column_choices) -> list[dict]:
    """Generate readings ordered by vehicle and event time, starting before 1970 with gaps of varying length."""
    rng, rows = random.Random(1), []
    for vehicle_id, num_rows in {FACTORY_ID: 150, "": 30, "V1": 1}.items():
        event_time = at(0).replace(year=1969, month=12, day=31, hour=23)
        for _ in range(num_rows):
            event_time += timedelta(
                seconds=rng.choice([0.000001, 1, 20, 20, 599, 600, 601])
            )
            rows.append(
                make_silver_row(
                    vehicle_id,
                    event_time,
                    **{
                        name: rng.choice(values)
                        for name, values in column_choices.items()
                    },
                )
            )
    return rows


def by_vehicle(rows: list[dict]) -> list[list[dict]]:
    return [
        list(vehicle_rows)
        for _, vehicle_rows in groupby(rows, key=lambda row: row["vehicle_id"])
    ]


def test_window_functions_match_python_reference(spark, any_cut):
    rows = generate_time_series(
        speed_kmph=range(1, 250),
        producer_id=["a", "b", None],
        engine_temp_c=[90] * 9 + [100],
    )
    result_df = t.with_sessions(
        make_silver_df(spark, rows),
        GAP_THRESHOLD,
        before=t.lag_row("producer_id"),
        after=t.lead_row("event_time"),
        hot=t.lag_row_where(col("is_engine_hot"), "producer_id"),
        top=t.max_preceding(col("speed_kmph")),
        total=t.sum_preceding(col("speed_kmph")),
        left=t.count_following(),
    )
    expected = []
    for vehicle_rows in by_vehicle(rows):
        for index, row in enumerate(vehicle_rows):
            preceding, following = vehicle_rows[:index], vehicle_rows[index + 1 :]
            if (
                not preceding
                or row["event_time"] - preceding[-1]["event_time"] > GAP_THRESHOLD
            ):
                session_start = row["event_time"]
            hot_engine_producers = [
                prev_row["producer_id"]
                for prev_row in preceding
                if prev_row["is_engine_hot"]
            ]
            speeds = [prev_row["speed_kmph"] for prev_row in preceding]
            expected.append(
                (
                    row["vehicle_id"],
                    row["event_time"],
                    session_start,
                    preceding[-1]["producer_id"] if preceding else None,
                    following[0]["event_time"] if following else None,
                    hot_engine_producers[-1] if hot_engine_producers else None,
                    max(speeds, default=None),
                    sum(speeds),
                    len(following),
                )
            )
    result_columns = [
        "session_start",
        "before.producer_id",
        "after.event_time",
        "hot.producer_id",
        "top",
        "total",
        "left",
    ]
    assert_rows_equal(
        result_df.select("vehicle_id", "event_time", *result_columns).toDF(
            *"abcdefghi"
        ),
        expected,
    )


def test_fuel_smoothing_matches_python_reference(spark, any_cut):
    rows = generate_time_series(
        fuel_level_pct=[50.0, 51.5, 53.25, 55.0, 58.0, 59.99] * 4
        + [60.0, 0.0, None, 255.0, float("nan")]
    )
    expected = []
    for vehicle_rows in by_vehicle(rows):
        prev_level = smoothed = None
        for row in vehicle_rows:
            level = row["fuel_level_pct"]
            if level is not None and 0 <= level <= 100:
                is_reset = prev_level is None or round(abs(level - prev_level), 2) >= 10
                prev_level = level
                smoothed = level if is_reset else 0.2 * level + 0.8 * smoothed
                expected.append(
                    (row["vehicle_id"], row["event_time"], level, is_reset, smoothed)
                )
    assert_rows_equal(smooth_fuel_levels(make_silver_df(spark, rows)), expected)


@pytest.mark.parametrize(
    "spacing_micros", [1, 1_000_000], ids=["in one burst", "over hours"]
)
def test_hot_key_is_split_into_bounded_slices(spark, spacing_micros):
    row_id = col("id")
    readings_df = spark.range(90_000).select(
        when(row_id % 3 == 0, FACTORY_ID)
        .otherwise((row_id % 1000).cast("string"))
        .alias("vehicle_id"),
        timestamp_micros(row_id * spacing_micros).alias("event_time"),
    )
    with scoped_settings(spark, {HOT_KEY_ROWS_SETTING: "500"}):
        slice_counts_df = (
            t.Timeline.by_vehicle(readings_df)
            .sliced.groupBy("vehicle_id", t.SLICE_COLUMN)
            .count()
        )
    assert slice_counts_df.agg(F.max("count")).first()[0] <= 510
    assert_rows_equal(
        slice_counts_df.where(col(t.SLICE_COLUMN).isNotNull())
        .select("vehicle_id")
        .distinct(),
        [(FACTORY_ID,)],
    )
