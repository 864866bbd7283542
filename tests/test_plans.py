"""Test the physical plan properties that jobs rely on to scale to large tables."""

import re
from contextlib import ExitStack
from unittest.mock import Mock

import pytest

from tachoflow.operators.curate import to_silver
from tachoflow.operators.metrics import AVG_SPEED, build_aggregates, aggregate_by_window
from tachoflow.operators.repair import filter_to_affected_windows
from tachoflow.operators.skew import BROADCAST_BYTES_SETTING
from tachoflow.plans import discover_jobs
from tachoflow.session import (
    SHARED_DIR_SETTING,
    materialize,
    scoped_settings,
    get_shared_dir,
)
from tachoflow.sinks.gold import GoldTables
from tachoflow.sinks.snapshot import SnapshotTable
from tachoflow.sources.tables import BRONZE_READINGS, SILVER_READINGS, STORED_SPEED
from tests.compare import assert_rows_equal
from tests.samples import at, make_bronze_df, make_silver_row, reading, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_silver_pushes_down_filters_and_partially_deduplicates_before_single_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(to_silver(BRONZE_READINGS.read(spark, data_dir)))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "GreaterThan(speed_kmph,0)" in pushed_filters
        and "LessThanOrEqual(engine_temp_c,120)" in pushed_filters
    )
    assert "row_number(), 1, Partial" in plan and count_shuffles(plan) == 1


def test_gold_metrics_share_one_column_pruned_scan_and_one_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(
        aggregate_by_window(SILVER_READINGS.read(spark, data_dir), build_aggregates())
    )
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "vehicle_id",
        "event_time",
        "speed_kmph",
        "engine_temp_c",
    ]
    assert "partial_avg" in plan and count_shuffles(plan) == 1


@pytest.mark.parametrize(
    "name", ["vehicle_dimension", "rule_change_impact", "curation_funnel"]
)
def test_report_with_multiple_groupings_scans_table_once(
    spark, data_dir, plan_of, name
):
    plan = plan_of(discover_jobs()[name](spark, data_dir))
    assert plan.count("ReadSchema") == 1 and "Join" not in plan


def test_message_body_is_parsed_once_despite_downstream_filters(
    spark, data_dir, plan_of
):
    assert (
        plan_of(discover_jobs()["hub_to_gold_batch"](spark, data_dir)).count(
            '{"frame_mark":'
        )
        == 1
    )


def test_repair_pushes_date_filter_down_to_silver_scan(spark, data_dir, plan_of):
    plan = plan_of(discover_jobs()["gold_window_repair"](spark, data_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(event_time,2025", plan)


def test_repair_of_many_sparse_days_keeps_pushdown_and_selects_only_affected_windows(
    spark, tmp_path, plan_of
):
    late_rows = [reading("V1", at(3 * 1440 * day + 1)) for day in range(100)]
    existing_rows = [
        make_silver_row(vehicle_id, at(1440 * day + minute))
        for day in range(300)
        for vehicle_id in ("V1", "V2")
        for minute in (2, 7)
    ]
    silver_df = SILVER_READINGS.read(
        spark, str(write_tables(tmp_path, silver_readings=existing_rows))
    )
    affected_df = filter_to_affected_windows(
        silver_df, make_bronze_df(spark, late_rows)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_time,2025", plan_of(affected_df)
    )
    assert_rows_equal(
        affected_df.select("vehicle_id", "event_time"),
        [("V1", at(3 * 1440 * day + 2)) for day in range(100)],
    )


def test_small_merge_does_not_shuffle_target_rows(
    spark, data_dir, tmp_path, plan_of, monkeypatch
):
    gold_tables = GoldTables.per_metric(spark, str(tmp_path), [AVG_SPEED])
    write_calls = []
    original_write = SnapshotTable._write
    single_window_df = materialize(STORED_SPEED.read(spark, data_dir).limit(1))
    gold_tables.overwrite(single_window_df)

    def spy_write(table, df, regroup):
        write_calls.append((plan_of(df), regroup))
        return original_write(table, df, regroup)

    monkeypatch.setattr(SnapshotTable, "_write", spy_write)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        gold_tables.merge(single_window_df)
        with scoped_settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
            gold_tables.merge(single_window_df)
    (small_merge_plan, regroup), (large_merge_plan, _) = write_calls
    assert (
        "BroadcastHashJoin LeftAnti" in small_merge_plan
        and count_shuffles(small_merge_plan) == 0
        and not regroup
    )
    assert "Broadcast" not in large_merge_plan


def test_smoothing_skewed_vehicle_computes_first_pass_once(
    spark, data_dir, finely_cut, plan_of
):
    assert "Scan parquet" not in plan_of(
        discover_jobs()["fuel_level_smoothing"](spark, data_dir)
    )


def test_daily_ranking_applies_partial_limit_before_shuffle(spark, data_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(discover_jobs()["hottest_vehicles_daily"](spark, data_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "trip_summary",
        "hot_engine_episodes",
        "position_fault_report",
        "time_weighted_speed",
        "fuel_level_jumps",
        "position_snapshots",
        "crawl_spot_visits",
        "reporting_completeness",
    ],
)
def test_window_functions_over_readings_are_partitioned_by_slice(
    spark, data_dir, finely_cut, plan_of, name
):
    plan = plan_of(discover_jobs()[name](spark, data_dir))
    partition_specs = re.findall(
        r"windowspecdefinition\(([^)]*?), event_time#\d+ ASC", plan
    )
    assert partition_specs and all("_slice" in spec for spec in partition_specs)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_settings_are_restored_when_scopes_overlap(spark):
    conf_key = "spark.tachoflow.example"
    first_scope = scoped_settings(spark, {conf_key: "1"})
    second_scope = scoped_settings(spark, {conf_key: "2"})
    with ExitStack() as stack:
        with first_scope:
            stack.enter_context(second_scope)
        assert spark.conf.get(conf_key) == "2"
    assert spark.conf.get(conf_key, None) is None


def test_shared_dir_must_be_configured_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf = {}
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(mock_spark)
    mock_spark.conf = {SHARED_DIR_SETTING: "hdfs:///scratch/"}
    assert get_shared_dir(mock_spark) == "hdfs:///scratch"
