"""Test fleet and data quality reports on small inputs with hand-computed expected results."""

from datetime import date

from tachoflow.plans.maintenance.rule_changes import RELAXED_RULES, changed_windows
from tachoflow.plans.quality.completeness import missed_readings
from tachoflow.plans.quality.delays import compute_settling_times
from tachoflow.plans.quality.hub import summarize_gateway_retries
from tachoflow.plans.quality.positions import detect_shared_ids
from tachoflow.plans.quality.watermarks import count_losses_by_gateway
from tachoflow.plans.vehicles.episodes import detect_speeding_episodes
from tachoflow.plans.vehicles.fleet import compute_hourly_peaks, build_vehicle_profiles
from tachoflow.plans.vehicles.fuel import compute_fuel_per_trip
from tachoflow.plans.vehicles.trips import detect_stops
from tachoflow.schemas import ENVELOPE_SCHEMA
from tachoflow.session import create_small_df
from tests.compare import assert_rows_equal
from tests.samples import (
    at,
    make_bronze_df,
    make_silver_row,
    make_envelope,
    reading,
    make_silver_df,
)

DAY = date(2025, 3, 10)


def test_hourly_peaks_cover_every_hour_of_trip(spark):
    rows = [
        make_silver_row(vehicle_id, at(minute))
        for vehicle_id in "AB"
        for minute in range(0, 186, 5)
    ]
    rows += [make_silver_row("C", at(185)), make_silver_row("C", at(330))]
    assert_rows_equal(
        compute_hourly_peaks(make_silver_df(spark, rows)),
        [
            (at(0), 2, 0, 2),
            (at(60), 0, 0, 2),
            (at(120), 0, 0, 2),
            (at(180), 1, 3, 3),
            (at(300), 1, 1, 1),
        ],
    )


def test_fuel_consumption_uses_only_distance_with_measured_fuel_use(spark):
    fuel_levels = {
        "all gauged": [50.0, 49.0, 48.0, 47.0, 46.0],
        "gauge fails": [50.0, 49.0, 48.0, None, None],
        "gauge skips": [50.0, None, 255.0, 47.0, 46.0],
        "refuels": [50.0, 49.0, 90.0, 89.0, 88.0],
    }
    rows = [
        make_silver_row(
            vehicle_id,
            at(10 * n),
            speed_kmph=60,
            fuel_level_pct=fuel_levels[vehicle_id][n],
        )
        for vehicle_id in fuel_levels
        for n in range(5)
    ]
    assert_rows_equal(
        compute_fuel_per_trip(make_silver_df(spark, rows)).drop(
            "trip_start", "trip_end"
        ),
        [
            ("all gauged", 40, 40, 4, 10, 0),
            ("gauge fails", 40, 20, 2, 10, 0),
            ("gauge skips", 40, 40, 4, 10, 0),
            ("refuels", 40, 30, 3, 10, 1),
        ],
    )


def test_missed_readings_are_counted_only_for_regular_reporting_intervals(spark):
    seconds_by_vehicle = {
        "steady": [0, 10, 10, 20, 30, 60, 5000],
        "shared": [0, 1, 4, 9, 16, 25],
    }
    rows = [
        reading(vehicle_id, at(0, second))
        for vehicle_id in seconds_by_vehicle
        for second in seconds_by_vehicle[vehicle_id]
    ]
    expected = [("steady", 10, 4, True, 2, 4 / 6), ("shared", 5, 5, False, None, None)]
    assert_rows_equal(missed_readings(make_bronze_df(spark, rows)), expected)


def test_retries_are_counted_per_gateway(spark):
    deliveries = [(0, 0), (0, 1), (0, 3), (5, 5), (6, 6), (6, 7)]
    messages = [
        make_envelope(n, reading(event_time=at(event_minute)), at(enqueued_minute))
        for n, (event_minute, enqueued_minute) in enumerate(deliveries)
    ]
    report_df = summarize_gateway_retries(
        create_small_df(spark, [*messages, make_envelope(9, b"{}")], ENVELOPE_SCHEMA)
    )
    assert_rows_equal(report_df, [("gw-1", 3, 2, 3, 3, 180)])


def test_repeated_position_jumps_flag_vehicle_id_as_shared(spark):
    rows = [make_silver_row("shared", at(n), latitude=10.0 + n % 2) for n in range(21)]
    rows += [
        make_silver_row("one leap", at(n), latitude=10.0 + (n > 9)) for n in range(21)
    ]
    assert_rows_equal(
        detect_shared_ids(make_silver_df(spark, rows)), [("shared", DAY, 20, 20, 1)]
    )


def test_stop_uses_last_valid_position(spark):
    rows = [
        make_silver_row(),
        make_silver_row(event_time=at(10), latitude=0.0, longitude=0.0),
    ]
    rows += [make_silver_row(event_time=at(40), fuel_level_pct=5.0)]
    assert_rows_equal(
        detect_stops(make_silver_df(spark, rows)),
        [("V1", at(10), at(40), 1800, 12.9, 77.6, -35)],
    )


def test_speeding_requires_two_consecutive_readings_above_limit(spark):
    speed_by_minute = {0: 130, 1: 120, 2: 121, 3: 141, 20: 150, 21: 80}
    rows = [
        make_silver_row(event_time=at(minute), speed_kmph=speed)
        for minute, speed in speed_by_minute.items()
    ]
    assert_rows_equal(
        detect_speeding_episodes(make_silver_df(spark, rows)),
        [("V1", at(2), at(3), 2, 141, 11)],
    )


def test_vehicle_profile_reports_most_frequent_gateway_and_cell(spark):
    rows = [
        make_silver_row(
            event_time=at(0), producer_id="b", latitude=1.005, longitude=-2.005
        ),
        make_silver_row(
            event_time=at(1), producer_id="a", latitude=1.005, longitude=-2.005
        ),
        make_silver_row(
            event_time=at(2), producer_id=None, latitude=0.005, longitude=0.005
        ),
        make_silver_row(
            event_time=at(3000), producer_id=None, latitude=None, is_geo_valid=None
        ),
    ]
    assert_rows_equal(
        build_vehicle_profiles(make_silver_df(spark, rows)),
        [("V1", at(0), at(3000), 2, 4, "a", 100, -201)],
    )


def test_window_settling_time_uses_latest_ingestion_time(spark):
    ingestion_minutes = {1: 2, 6: 7, 7: 11, 12: 26}
    rows = [
        make_silver_row(
            event_time=at(event_minute), ingestion_time=at(ingestion_minute)
        )
        for event_minute, ingestion_minute in ingestion_minutes.items()
    ]
    assert_rows_equal(
        compute_settling_times(make_silver_df(spark, rows)),
        [(DAY, 3, 60, 660, 660, 660, 1)],
    )


def test_clock_skew_losses_count_only_otherwise_on_time_rows(spark):
    rows = [reading("fast", at(30), producer_id="ahead", ingestion_time=at(0))]
    rows += [
        reading("V1", at(event_minute), ingestion_time=at(25))
        for event_minute in (-11, 19, 24)
    ]
    assert_rows_equal(
        count_losses_by_gateway(make_bronze_df(spark, rows)), [("ahead", 3, 1, 1800)]
    )


def test_relaxed_rules_add_and_change_windows(spark):
    rows = [
        reading(),
        reading(event_time=at(1), speed_kmph=0),
        reading("V2"),
        reading("V3", engine_temp_c=20),
    ]
    assert_rows_equal(
        changed_windows(make_bronze_df(spark, rows), RELAXED_RULES),
        [(DAY, 1, 0, 1, 1, -12.5)],
    )
