"""Test windowed aggregation and upserts by key."""

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, lit

from tachoflow.operators.metrics import build_aggregates, aggregate_by_window
from tachoflow.operators.upsert import upsert
from tachoflow.plans.maintenance.merges import VERSIONED_SPEED_SCHEMA, merge_backlog
from tachoflow.schemas import GOLD_SPEED_SCHEMA, SPEED_UPDATE_SCHEMA, WINDOW_KEY
from tachoflow.session import create_small_df
from tachoflow.sinks.snapshot import SnapshotTable
from tests.compare import assert_rows_equal
from tests.samples import at, make_silver_row, make_silver_df, window

KEYED_SPEEDS = st.dictionaries(
    st.tuples(st.sampled_from(["V1", "v1", ""]), st.sampled_from([0, 5])),
    st.floats(1, 250),
)


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    rows = [
        make_silver_row(event_time=at(0), speed_kmph=10, engine_temp_c=101),
        make_silver_row(event_time=at(5, -0.000001), speed_kmph=15),
        make_silver_row(event_time=at(5), speed_kmph=70),
    ]
    assert_rows_equal(
        aggregate_by_window(make_silver_df(spark, rows), build_aggregates()),
        [("V1", at(0), at(5), 12.5, 101, 2), ("V1", at(5), at(10), 70, 90, 1)],
    )


def test_daily_windows_are_aligned_to_utc(spark):
    daily_counts = aggregate_by_window(
        make_silver_df(spark, [make_silver_row()]), [count("*")], timedelta(days=1)
    )
    assert_rows_equal(daily_counts, [("V1", at(-10 * 60), at(14 * 60), 1)])


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(stored=KEYED_SPEEDS, updates=KEYED_SPEEDS)
def test_upsert_matches_dict_update_and_is_idempotent(spark, stored, updates):
    def make_speed_df(speeds):
        return create_small_df(
            spark,
            [window(*key, avg_speed=speed) for key, speed in speeds.items()],
            GOLD_SPEED_SCHEMA,
        )

    merged = upsert(make_speed_df(stored), make_speed_df(updates), WINDOW_KEY)
    assert_rows_equal(merged, make_speed_df(stored | updates))
    assert_rows_equal(
        upsert(merged, make_speed_df(updates), WINDOW_KEY, are_few=True), merged
    )


@pytest.fixture
def speeds(spark, tmp_path):
    table = SnapshotTable(
        spark, str(tmp_path), VERSIONED_SPEED_SCHEMA, by="window_start"
    )
    table.overwrite(
        create_small_df(spark, [window("V1", 0, avg_speed=1.0)], VERSIONED_SPEED_SCHEMA)
    )
    return table


def create_speed_updates(spark, *updates):
    return create_small_df(
        spark,
        [
            window(vehicle, 0, batch_id=batch, avg_speed=speed)
            for batch, vehicle, speed in updates
        ],
        SPEED_UPDATE_SCHEMA,
    )


def test_replaying_old_batch_is_noop(spark, speeds):
    merge_backlog(
        speeds,
        create_speed_updates(
            spark, (2, "V1", 20.0), (1, "V1", 90.0), (2, "V1", 20.0), (1, "V2", 5.0)
        ),
    )
    merge_backlog(speeds, create_speed_updates(spark, (1, "V1", 90.0)))
    assert_rows_equal(
        speeds.read().select("vehicle_id", "avg_speed", "last_batch_id"),
        [("V1", 20, 2), ("V2", 5, 1)],
    )


@pytest.mark.parametrize(
    ("updates", "reason"),
    [
        ([(1, None, 2.0)], "null key"),
        ([(1, "V1", 2.0), (1, "V1", 3.0), (2, "V1", 4.0)], "two values for one key"),
    ],
)
def test_ambiguous_backlog_raises_and_leaves_table_unchanged(
    spark, speeds, updates, reason
):
    with pytest.raises(Exception, match=reason):
        merge_backlog(speeds, create_speed_updates(spark, *updates))
    assert_rows_equal(speeds.read().select("avg_speed"), [(1,)])


def test_backlog_with_schema_mismatch_raises(spark, speeds):
    valid_df = create_speed_updates(spark, (1, "V1", 2.0))
    for mismatched_df in (
        valid_df.drop("window_end"),
        valid_df.withColumn("avg_speed", lit("2")),
    ):
        with pytest.raises(ValueError, match="do not fit"):
            merge_backlog(speeds, mismatched_df)
