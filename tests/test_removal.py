"""Test retention and erasure, including physical file deletion and recovery from interrupted runs."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tachoflow.folder import Folder
from tachoflow.plans.maintenance.removals import (
    matches_vehicle_ids,
    layer_retention,
    vehicle_erasure,
)
from tachoflow.schemas import BRONZE_SCHEMA
from tachoflow.sinks.append import AppendTable
from tachoflow.sinks.removal import delete_rows, expire_partitions, find_orphaned_dirs
from tests.compare import assert_rows_equal
from tests.samples import (
    at,
    make_bronze_df,
    make_silver_row,
    reading,
    window,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60


def read_vehicle_ids_from_files(root_dir) -> set:
    """Return the vehicle IDs in all Parquet files under `root_dir`, including files no table references."""
    return {
        vehicle_id
        for file in root_dir.rglob("*.parquet")
        for vehicle_id in pq.read_table(file)["vehicle_id"].to_pylist()
    }


def write_all_layers(data_dir, minutes_by_vehicle):
    readings = [
        make_silver_row(vehicle_id, at(minutes), ingestion_time=at(minutes))
        for vehicle_id, minutes in minutes_by_vehicle.items()
    ]
    metrics = {"avg_speed": 1.0, "max_engine_temp": 90.0, "event_count": 1}
    windows = [
        window(vehicle_id, minutes, **metrics)
        for vehicle_id, minutes in minutes_by_vehicle.items()
    ]
    gold_tables = dict.fromkeys(
        ["stored_speed_5min", "stored_temp_5min", "stored_count_5min"], windows
    )
    return str(
        write_tables(
            data_dir, bronze_readings=readings, silver_readings=readings, **gold_tables
        )
    )


def test_retention_deletes_expired_partitions_and_is_idempotent(spark, tmp_path):
    data_dir = write_all_layers(
        tmp_path / "data",
        {
            "today": 0,
            "third day": -3 * MINUTES_PER_DAY,
            "ninth day": -9 * MINUTES_PER_DAY,
            "old": -10 * MINUTES_PER_DAY,
        },
    )
    report_df = layer_retention(spark, data_dir, str(tmp_path / "work")).select(
        "keep_from", "removed_rows"
    )
    assert_rows_equal(
        report_df,
        [(date(2025, 3, 10), 3), (date(2025, 3, 7), 2), *[(date(2025, 3, 1), 1)] * 3],
    )
    assert read_vehicle_ids_from_files(tmp_path / "work/bronze") == {"today"}
    assert read_vehicle_ids_from_files(tmp_path / "work") == {
        "today",
        "third day",
        "ninth day",
    }
    assert_rows_equal(
        layer_retention(spark, data_dir, str(tmp_path / "work")).select("removed_rows"),
        [(0,)] * 5,
    )


def test_erasure_purges_vehicles_from_all_files_and_is_idempotent(spark, tmp_path):
    data_dir = write_all_layers(
        tmp_path / "data", {"V1": 0, " v2000003": 0, "V2000018": -MINUTES_PER_DAY}
    )
    work_dir = tmp_path / "a folder"
    assert_rows_equal(
        vehicle_erasure(spark, data_dir, str(work_dir)).select(
            "erased_rows", "kept_rows"
        ),
        [(1, 1), (1, 0)] * 5,
    )
    assert read_vehicle_ids_from_files(work_dir) == {"V1"}
    assert_rows_equal(
        vehicle_erasure(spark, data_dir, str(work_dir)).select(
            "erased_rows", "kept_rows"
        ),
        [(0, 1)] * 5,
    )


@pytest.mark.parametrize("renames", range(4))
def test_interrupted_erasure_can_be_retried(spark, tmp_path, monkeypatch, renames):
    table = AppendTable(spark, str(tmp_path), BRONZE_SCHEMA, by="ingestion_time")
    for vehicle_ids in (["gone", "A", "A"], ["gone"], [None, "gone"], ["B"]):
        table.append(make_bronze_df(spark, map(reading, vehicle_ids)).coalesce(1))
    original_files = set(table.read().inputFiles())
    original_move_to = Folder.move_to
    allowed_renames = iter(range(renames))

    def move_or_fail(folder, target):
        if next(allowed_renames, None) is None:
            raise OSError("made up: the storage went away")
        original_move_to(folder, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", move_or_fail)
        delete_rows(table, matches_vehicle_ids(["gone"]))
    delete_rows(table, matches_vehicle_ids(["gone"]))
    assert_rows_equal(
        table.read().select("vehicle_id"), [("A",), ("A",), ("B",), (None,)]
    )
    assert (
        "gone" not in read_vehicle_ids_from_files(tmp_path)
        and set(table.read().inputFiles()) < original_files
    )


def test_expired_files_from_previous_run_are_orphaned_not_deleted(spark, tmp_path):
    AppendTable(spark, str(tmp_path), BRONZE_SCHEMA, by="ingestion_time").append(
        make_bronze_df(spark, [reading()])
    )
    table = AppendTable(spark, str(tmp_path), BRONZE_SCHEMA, by="ingestion_time")
    expire_partitions(table, date(2025, 3, 11))
    assert (
        table.read().isEmpty()
        and len(find_orphaned_dirs(table)) == 1
        and read_vehicle_ids_from_files(tmp_path) == {"V1"}
    )
