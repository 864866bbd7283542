"""Test sink tables and their catalog registration."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from tachoflow.operators.metrics import AVG_SPEED
from tachoflow.schemas import GOLD_SPEED_SCHEMA
from tachoflow.session import create_small_df
from tachoflow.sinks.append import AppendTable
from tachoflow.sinks.catalog import register_external_table
from tachoflow.sinks.gold import GoldTables
from tachoflow.sinks.snapshot import SnapshotTable
from tachoflow.sinks.views import ReportingSchema
from tests.compare import assert_rows_equal
from tests.samples import at, append_parquet_file, window

MINUTES_PER_DAY = 24 * 60


def speeds(spark, *rows):
    return create_small_df(
        spark,
        [window("V1", minutes, avg_speed=speed) for minutes, speed in rows],
        GOLD_SPEED_SCHEMA,
    )


def failing(df):
    return df.repartition(2).withColumn(
        "avg_speed", raise_error(col("vehicle_id")).cast("double")
    )


def daily(spark, table_dir, **options):
    return SnapshotTable(
        spark, str(table_dir), GOLD_SPEED_SCHEMA, by="window_start", **options
    )


def test_merge_rewrites_only_affected_hour_and_preserves_reader_snapshots(
    spark, tmp_path
):
    gold = GoldTables.per_metric(spark, str(tmp_path), [AVG_SPEED])
    table = gold.tables[AVG_SPEED.table]
    gold.merge(
        speeds(
            spark,
            (0, 1.0),
            (MINUTES_PER_DAY, 2.0),
            (MINUTES_PER_DAY + 5, 3.0),
            (MINUTES_PER_DAY + 60, 4.0),
        )
    )
    partition_paths = table.locations()
    snapshot_df = table.read()

    assert gold.merge(speeds(spark, (MINUTES_PER_DAY, 9.0))) == {"2025-03-11T1000"}

    assert table.unused_folders() == [partition_paths.pop("2025-03-11T1000")]
    assert partition_paths.items() < table.locations().items()
    assert_rows_equal(table.read().select("avg_speed"), [(1,), (3,), (4,), (9,)])
    assert_rows_equal(snapshot_df.select("avg_speed"), [(1,), (2,), (3,), (4,)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = daily(spark, tmp_path)
    table.overwrite(speeds(spark, (0, 1.0)))
    with pytest.raises(Exception, match="V1"):
        table.overwrite(failing(speeds(spark, (0, 2.0))))
    assert_rows_equal(table.read().select("avg_speed"), [(1,)])


def test_rewrite_fails_on_concurrent_commit(spark, tmp_path):
    def transform_with_concurrent_write(_existing_df):
        daily(spark, tmp_path).overwrite(speeds(spark, (0, 1.0)))
        return speeds(spark, (0, 2.0))

    with pytest.raises(FileExistsError):
        daily(spark, tmp_path).rewrite({"2025-03-10"}, transform_with_concurrent_write)
    assert_rows_equal(daily(spark, tmp_path).read().select("avg_speed"), [(1,)])


def test_merge_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id in ("first", "first", "second"):
        daily(spark, tmp_path).merge(
            speeds(spark, (0, 1.0)),
            lambda existing_df, new_df: existing_df.union(new_df),
            batch_id,
        )
    assert daily(spark, tmp_path).read().count() == 2


def test_replace_periods_preserves_other_partitions_and_overwrite_drops_them(
    spark, tmp_path
):
    table = daily(spark, tmp_path)
    table.overwrite(speeds(spark, (0, 1.0), (MINUTES_PER_DAY, 2.0)))
    table.replace_periods(speeds(spark, (5, 3.0)))
    assert_rows_equal(table.read().select("avg_speed"), [(2,), (3,)])
    table.overwrite(speeds(spark, (5, 4.0)))
    assert_rows_equal(table.read().select("avg_speed"), [(4,)])


def test_cleanup_deletes_only_directories_written_by_same_instance(spark, tmp_path):
    daily(spark, tmp_path).overwrite(speeds(spark, (0, 1.0)))
    table = daily(spark, tmp_path, retention=timedelta(0))
    preexisting_paths = list(table.locations().values())
    for speed in (2.0, 3.0):
        table.overwrite(speeds(spark, (0, speed)))
    assert table.unused_folders() == preexisting_paths


def test_reopening_table_with_different_partitioning_fails(spark, tmp_path):
    daily(spark, tmp_path).overwrite(speeds(spark, (0, 1.0)))
    with pytest.raises(ValueError, match="laid out by"):
        daily(spark, tmp_path, span=timedelta(hours=1)).read()


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), GOLD_SPEED_SCHEMA)
    for load_id in ("a", "a", "b"):
        table.append(speeds(spark, (0, 1.0)), load_id)
    with pytest.raises(Exception, match="V1"):
        table.append(failing(speeds(spark, (0, 2.0))))
    with pytest.raises(ValueError, match="do not fit"):
        table.append(speeds(spark, (0, 2.0)).drop("window_end"))
    assert_rows_equal(
        table.read_with_load().select("load", "avg_speed"), [("a", 1), ("b", 1)]
    )
    assert [path.name for path in tmp_path.iterdir()] == ["segment=0000000000"]


def test_glob_pattern_matches_given_and_later_segments(spark, tmp_path):
    segment_ids = [0, 9, 10, 99, 190, 200, 1000]
    table = AppendTable(spark, str(tmp_path), GOLD_SPEED_SCHEMA)
    for segment_id in segment_ids:
        (tmp_path / f"segment={segment_id:010d}").mkdir()
    for index, segment_id in enumerate(segment_ids):
        assert [
            int(path[-10:]) for path in table.folder.matches(table.pattern(segment_id))
        ] == segment_ids[index:]


def test_overwrite_deletes_current_run_loads_and_archives_earlier_ones(spark, tmp_path):
    AppendTable(spark, str(tmp_path), GOLD_SPEED_SCHEMA).append(speeds(spark, (0, 1.0)))
    table = AppendTable(spark, str(tmp_path), GOLD_SPEED_SCHEMA)
    table.append(speeds(spark, (0, 2.0)))
    table.overwrite(speeds(spark, (0, 3.0)))
    assert_rows_equal(table.read().select("avg_speed"), [(3,)])
    assert (
        len(list(tmp_path.rglob("*.parquet"))) == 2
        and len(list(tmp_path.glob("_removed/*/*/*.parquet"))) == 1
    )
    with pytest.raises(ValueError, match="no part of a load"):
        table.remove(table.folder.path)


def test_publish_is_idempotent_and_view_counts_minute_boundaries(spark, tmp_path):
    row = window("an id of more than ten letters ", 0, avg_speed=1.0) | {
        "window_start": at(0, 59)
    }
    parquet_file = append_parquet_file(tmp_path / "it's here", [row], GOLD_SPEED_SCHEMA)
    for _ in range(2):
        reporting = ReportingSchema(spark, "repeatable", str(tmp_path / "warehouse"))
        reporting.publish_folder(AVG_SPEED, str(parquet_file.parent))
    assert_rows_equal(
        reporting.read(AVG_SPEED.view), [(row["vehicle_id"], 1, at(0, 59), at(5), 5)]
    )
    assert Path(parquet_file).exists()


def test_separate_session_sees_every_merge_or_fails_on_missing_files(spark, tmp_path):
    base_path = str(tmp_path / "it's gold")
    gold = GoldTables.per_metric(spark, base_path, [AVG_SPEED])
    gold.create()
    reporting = ReportingSchema(
        spark.newSession(), "dashboards", str(tmp_path / "warehouse")
    )
    reporting.publish_gold(base_path, [AVG_SPEED])

    def read_view():
        return reporting.read(AVG_SPEED.view).select("avg_speed")

    assert_rows_equal(read_view(), [])
    gold.merge(speeds(spark, (0, 1.0), (MINUTES_PER_DAY, 2.0)))
    snapshot_df, stale_df = read_view(), read_view()
    gold.merge(speeds(spark, (0, 3.0), (60, 4.0)))
    assert_rows_equal(snapshot_df, [(1,), (2,)])

    table = gold.tables[AVG_SPEED.table]
    latest_df = read_view()
    table.clean_up()
    assert table.unused_folders() == []
    for df in (latest_df, read_view()):
        assert_rows_equal(df, [(2,), (3,), (4,)])
    with pytest.raises(Exception, match="are missing|FILE_NOT_EXIST"):
        stale_df.collect()

    shutil.rmtree(table.locations()["2025-03-11T1000"].removeprefix("file:"))
    with pytest.raises(Exception, match="are missing"):
        read_view().collect()


def test_register_external_table_does_not_drop_managed_table(spark, tmp_path):
    speeds(spark, (0, 1.0)).write.saveAsTable("owned_by_someone")
    with pytest.raises(ValueError, match="not an external table"):
        register_external_table(
            spark, "owned_by_someone", GOLD_SPEED_SCHEMA, str(tmp_path)
        )
    assert spark.table("owned_by_someone").count() == 1
