"""Test edge cases of validation, deduplication and derived columns."""

from datetime import UTC, datetime

import pytest

from tachoflow import Rules
from tachoflow.operators.curate import to_silver
from tachoflow.plans.quality.invariants import count_invariant_violations
from tachoflow.plans.quality.rejects import find_rejected_rows
from tachoflow.schemas import SILVER_SCHEMA, column_types
from tests.compare import assert_rows_equal
from tests.samples import at, make_bronze_df, make_silver_row, reading, make_silver_df

NAN = float("nan")


def curate_column_values(spark, column, values, rules=Rules()):
    rows = [
        reading(event_time=at(minute), **{column: value})
        for minute, value in enumerate(values)
    ]
    return to_silver(make_bronze_df(spark, rows), rules)


def test_silver_column_types_and_order_match_schema(spark):
    silver = to_silver(make_bronze_df(spark, [reading()]))
    assert list(column_types(silver.schema).items()) == list(
        column_types(SILVER_SCHEMA).items()
    )


def test_speed_limits_units_and_moving_flag(spark):
    silver = curate_column_values(
        spark, "speed_kmph", [None, -1, 0, 1, 5, 6, 250, 251, 2**31 - 1]
    )
    assert_rows_equal(
        silver.select("speed_kmph", "speed_mps", "is_vehicle_moving"),
        [(1, 0.28, False), (5, 1.39, False), (6, 1.67, True), (250, 69.44, True)],
    )


def test_temperature_limits_and_hot_flag(spark):
    silver = curate_column_values(
        spark, "engine_temp_c", [None, 59, 60, 99, 100, 120, 121]
    )
    assert_rows_equal(
        silver.select("engine_temp_c", "is_engine_hot"),
        [(60, False), (99, False), (100, True), (120, True)],
    )


def test_custom_rules_override_thresholds(spark):
    silver = curate_column_values(
        spark,
        "speed_kmph",
        [0, 80, 81],
        Rules(speed_above=-1, speed_up_to=80, moving_above=0),
    )
    assert_rows_equal(
        silver.select("speed_kmph", "is_vehicle_moving"), [(0, False), (80, True)]
    )


def test_only_id_event_time_speed_and_temperature_are_required(spark):
    sparse_row = reading(
        "", producer_id=None, fuel_level_pct=None, latitude=None, longitude=None
    )
    silver = to_silver(
        make_bronze_df(spark, [reading(None), reading(event_time=None), sparse_row])
    )
    assert_rows_equal(silver.select("vehicle_id"), [("",)])


def test_invalid_coordinates_are_flagged_not_filtered(spark):
    cases = [
        (90.0, -180.0, True),
        (-90.0, 180.0, True),
        (90.1, 0.0, False),
        (0.0, -180.1, False),
        (NAN, 0.0, False),
        (None, 200.0, False),
        (None, 0.0, None),
    ]
    rows = [
        reading(event_time=at(n), latitude=case[0], longitude=case[1])
        for n, case in enumerate(cases)
    ]
    assert_rows_equal(
        to_silver(make_bronze_df(spark, rows)).select(
            "latitude", "longitude", "is_geo_valid"
        ),
        cases,
    )


@pytest.mark.parametrize(
    ("event_time", "ingestion_time", "delay"),
    [
        (at(0, 0.1), at(0, 1.9), 1),
        (at(0, 0.9), at(0, 1.1), 1),
        (at(2), at(0), -120),
        (
            datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
            datetime(1970, 1, 1, tzinfo=UTC),
            1,
        ),
    ],
)
def test_ingestion_delay_floors_timestamps_before_subtracting(
    spark, event_time, ingestion_time, delay
):
    bronze = make_bronze_df(
        spark, [reading(event_time=event_time, ingestion_time=ingestion_time)]
    )
    assert_rows_equal(to_silver(bronze).select("ingestion_delay_sec"), [(delay,)])


def test_deduplication_keeps_earliest_valid_row_regardless_of_order(spark):
    duplicates = [
        reading(speed_kmph=0, ingestion_time=at(1)),
        reading(speed_kmph=20, ingestion_time=at(2), fuel_level_pct=NAN),
        reading(
            speed_kmph=20,
            ingestion_time=at(2),
            fuel_level_pct=None,
            producer_id="winner",
        ),
        reading(speed_kmph=30, ingestion_time=at(2)),
        reading(speed_kmph=10, ingestion_time=at(3)),
    ]
    for rows in (duplicates, duplicates[::-1]):
        assert_rows_equal(
            to_silver(make_bronze_df(spark, rows).repartition(3)).select("producer_id"),
            [("winner",)],
        )


def test_vehicle_ids_are_case_and_whitespace_sensitive(spark):
    assert (
        to_silver(make_bronze_df(spark, map(reading, ["V1", "v1", "V1 "]))).count() == 3
    )


def test_rejected_row_counts_with_many_duplicates(spark):
    bronze = make_bronze_df(
        spark, [reading()] * 500 + [reading(speed_kmph=0), reading("V2")]
    ).repartition(7)
    assert_rows_equal(
        find_rejected_rows(bronze).groupBy("reason").count(),
        [("repeat", 499), ("speed", 1)],
    )


def test_counts_invariant_violations(spark):
    rows = [
        make_silver_row(),
        make_silver_row(),
        make_silver_row("V2", is_engine_hot=True),
        make_silver_row("V3", speed_kmph=251, latitude=None),
    ]
    assert_rows_equal(
        count_invariant_violations(make_silver_df(spark, rows)).where(
            "broken_rows > 0"
        ),
        [
            ("unique_key", 1),
            ("is_engine_hot", 1),
            ("speed_range", 1),
            ("is_geo_valid", 1),
        ],
    )
