"""End-to-end pipeline tests, from the hub to the views, via the Python API and the CLI."""

import os
import threading
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from tachoflow import Hub, Pipeline
from tachoflow.cli import main
from tachoflow.operators.ingest import BRONZE_WITH_HUB_METADATA
from tachoflow.plans import discover_jobs
from tachoflow.plans.maintenance.backfill import bronze_to_gold_backfill
from tachoflow.schemas import ENVELOPE_SCHEMA
from tachoflow.sinks.append import AppendTable
from tachoflow.sinks.views import COMBINED_VIEW
from tachoflow.sources.tail import SegmentTail
from tachoflow.streaming.layers import start_bronze
from tachoflow.streaming.runner import Runner
from tests.compare import assert_rows_equal
from tests.samples import at, make_envelope, append_parquet_file, reading, write_tables


def send_messages(hub_dir, *minutes):
    messages = [
        make_envelope(int(minute), reading(event_time=at(minute)), at(minute + 1))
        for minute in minutes
    ]
    return append_parquet_file(hub_dir, messages, ENVELOPE_SCHEMA)


def counts(pipeline):
    return pipeline.views().select("window_start", "event_count")


def test_scheduled_runs_are_incremental_and_catch_up_adds_late_events(spark, tmp_path):
    hub_dir = tmp_path / "hub"
    send_messages(hub_dir, 1, 31)
    pipeline = Pipeline(
        spark, Hub.files(str(hub_dir)), str(tmp_path / "base"), schema="scheduled"
    )
    pipeline.run_once()
    send_messages(hub_dir, 2, 31, 32)
    pipeline.run_once()
    assert pipeline.bronze.read().count() == 5
    assert_rows_equal(counts(pipeline), [(at(0), 1), (at(30), 2)])

    for _ in range(2):
        pipeline.catch_up()
        assert_rows_equal(counts(pipeline), [(at(0), 2), (at(30), 2)])
    assert pipeline.silver.read().count() == 4
    assert_rows_equal(
        spark.table(f"scheduled.{COMBINED_VIEW}").select("is_complete"),
        [(True,), (True,)],
    )


def test_max_clock_lead_prevents_future_events_from_advancing_watermark(
    spark, tmp_path
):
    hub_dir = tmp_path / "hub"
    max_lead = timedelta(minutes=5)
    append_parquet_file(
        hub_dir,
        [
            make_envelope(0, reading("V2", at(500_000))),
            make_envelope(1, reading(event_time=at(5))),
        ],
        ENVELOPE_SCHEMA,
    )
    pipeline = Pipeline(
        spark,
        Hub.files(str(hub_dir)),
        str(tmp_path / "base"),
        schema="guarded",
        max_clock_lead=max_lead,
    )
    pipeline.catch_up()
    send_messages(hub_dir, 6)
    pipeline.run_once()
    assert pipeline.bronze.read().count() == 3
    assert_rows_equal(counts(pipeline), [(at(5), 2)])


def test_layers_can_run_as_separate_applications(spark, tmp_path):
    hub_dir = tmp_path / "hub"
    base_dir = str(tmp_path / "base")
    send_messages(hub_dir, 1, 2)
    Pipeline(spark, Hub.files(str(hub_dir)), base_dir, layers=["bronze"]).run_once()
    silver_pipeline, gold_pipeline = (
        Pipeline(spark, None, base_dir, schema="apart", layers=[layer])
        for layer in ("silver", "gold")
    )
    gold_pipeline.run_once()
    assert gold_pipeline.views().isEmpty()
    silver_pipeline.run_once()
    gold_pipeline.run_once()
    assert_rows_equal(counts(gold_pipeline), [(at(0), 2)])
    with pytest.raises(ValueError, match="needs both layers"):
        gold_pipeline.catch_up()


@pytest.mark.parametrize(
    ("layers", "reason"),
    [(["bronze"], "needs a hub"), ([], "some of"), (["tin"], "some of")],
)
def test_rejects_invalid_layer_config(spark, tmp_path, layers, reason):
    with pytest.raises(ValueError, match=reason):
        Pipeline(spark, None, str(tmp_path), layers=layers)


def test_backlog_is_recounted_for_batch_that_completes_mid_count(
    spark, tmp_path, monkeypatch
):
    hub_dir = tmp_path / "hub"
    hub_dir.mkdir()
    pipeline = Pipeline(
        spark,
        Hub.files(str(hub_dir)),
        str(tmp_path / "base"),
        layers=["bronze", "silver"],
    )
    original_rows_since = SegmentTail.rows_since
    deadline = time.monotonic() + 180

    def delayed_rows_since(tail, since):
        if not any(hub_dir.iterdir()):
            send_messages(hub_dir, 1, 2)
            while not all(
                any(progress.numInputRows for progress in query.recentProgress)
                for query in spark.streams.active
            ):
                time.sleep(0.1)
        return original_rows_since(tail, since)

    monkeypatch.setattr(SegmentTail, "rows_since", delayed_rows_since)
    service_thread = threading.Thread(
        target=pipeline.run_forever, kwargs={"report_every": timedelta(seconds=1)}
    )
    service_thread.start()
    try:
        while (
            health_df := pipeline.health.read().where(
                "input_rows = 2 AND backlog_rows IS NOT NULL"
            )
        ).isEmpty():
            assert time.monotonic() < deadline
            time.sleep(1)
        assert_rows_equal(health_df.select("backlog_rows"), [(0,)])
    finally:
        for query in spark.streams.active:
            query.stop()
        service_thread.join()


def test_live_streams_update_views_and_record_health_across_segments(spark, tmp_path):
    hub_dir = tmp_path / "hub"
    deadline = time.monotonic() + 180
    hub_dir.mkdir()
    pipeline = Pipeline(
        spark,
        Hub.files(str(hub_dir)),
        str(tmp_path / "base"),
        schema="live",
        segment_loads=1,
    )

    def wait_until(condition):
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(1)

    service_thread = threading.Thread(
        target=pipeline.run_forever, kwargs={"report_every": timedelta(seconds=1)}
    )
    service_thread.start()
    try:
        send_messages(hub_dir, 1, 2)
        wait_until(lambda: pipeline.health.read().where("input_rows = 2").count() == 3)
        assert_rows_equal(counts(pipeline), [(at(0), 2)])
        assert (
            pipeline.health.read()
            .where("input_rows = 2 AND backlog_rows = 0 AND state_rows > 0")
            .count()
            == 2
        )
        send_messages(hub_dir, 3)
        wait_until(
            lambda: len(list(tmp_path.glob("base/checkpoints/*/first_segment/at=1")))
            == 2
        )
        wait_until(lambda: len(spark.streams.active) == 3)
        assert_rows_equal(counts(pipeline), [(at(0), 3)])
    finally:
        spark.streams.active[0].stop()
        service_thread.join(60)
    assert not service_thread.is_alive() and not spark.streams.active


def test_stream_failure_stops_service(spark, tmp_path):
    hub_dir = tmp_path / "hub"
    hub_dir.mkdir()
    (hub_dir / "damaged.parquet").write_bytes(b"made up: not a Parquet file")
    with pytest.raises(StreamingQueryException):
        Pipeline(
            spark, Hub.files(str(hub_dir)), str(tmp_path / "base"), schema="failing"
        ).run_forever()
    assert not spark.streams.active


def test_ingestion_ignores_files_deleted_after_batch_planning_by_default(
    spark, tmp_path
):
    def ingest(base_dir, **options):
        send_messages(base_dir / "hub", 1)
        expiring_file = send_messages(base_dir / "hub", 2)

        class SourceDeletingTable(AppendTable):
            def append(self, df, name):
                expiring_file.unlink()
                return super().append(df, name)

        bronze_table = SourceDeletingTable(
            spark, str(base_dir / "bronze"), BRONZE_WITH_HUB_METADATA
        )
        start_bronze(
            Runner(str(base_dir)),
            Hub.files(str(base_dir / "hub"), options).stream(spark),
            bronze_table,
        ).awaitTermination()
        return bronze_table.read().select("sequence_number")

    assert_rows_equal(ingest(tmp_path / "tolerant"), [(1,)])
    with pytest.raises(StreamingQueryException, match="FILE_NOT_EXIST"):
        ingest(tmp_path / "strict", ignoreMissingFiles="false")


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    hub_dir = tmp_path / "hub"
    send_messages(hub_dir, 1)
    pipeline = Pipeline(
        spark, Hub.files(str(hub_dir)), str(tmp_path / "base"), layers=["bronze"]
    )
    pipeline.run_once()
    os.utime(send_messages(hub_dir, 2), (0, time.time() - 8 * 86_400))
    pipeline.run_once()
    assert pipeline.bronze.read().count() == 2


def test_streams_and_catch_up_do_not_rescan_completed_segments(spark, tmp_path):
    hub_dir = tmp_path / "hub"
    base_dir = tmp_path / "base"
    pipeline = Pipeline(
        spark,
        Hub.files(str(hub_dir)),
        str(base_dir),
        schema="segmented",
        segment_loads=1,
    )
    send_messages(hub_dir, 31)
    pipeline.run_once()
    send_messages(hub_dir, 32)
    pipeline.catch_up()

    corrupt_files = [
        next((base_dir / layer).glob("segment=0000000000/*/day=*")) / "trap.parquet"
        for layer in ("bronze", "silver")
    ]
    for corrupt_file in corrupt_files:
        corrupt_file.write_bytes(b"made up: whoever reads this file fails")
    send_messages(hub_dir, 1, 33)
    pipeline.run_once()
    corrupt_files[1].unlink()
    pipeline.catch_up()
    assert_rows_equal(counts(pipeline), [(at(0), 1), (at(30), 3)])


def test_backfill_repairs_pipeline_and_streams_resume(spark, tmp_path):
    hub_dir = tmp_path / "hub"
    base_dir = str(tmp_path / "base")
    send_messages(hub_dir, 31)
    pipeline = Pipeline(spark, Hub.files(str(hub_dir)), base_dir, schema="rebuilt")
    pipeline.run_once()
    archive_dir = write_tables(
        tmp_path / "archive",
        bronze_readings=[reading(event_time=at(minute)) for minute in (1, 31, 32)],
    )
    bronze_to_gold_backfill(spark, str(archive_dir), base_dir)
    assert_rows_equal(counts(pipeline), [(at(0), 1), (at(30), 2)])

    send_messages(hub_dir, 32, 33)
    pipeline.run_once()
    assert pipeline.silver.read().count() == 4
    assert_rows_equal(counts(pipeline), [(at(0), 1), (at(30), 3)])
    pipeline.rebuild()
    assert_rows_equal(counts(pipeline), [(at(30), 3)])


def test_catch_up_job_preserves_reporting_views_and_rerun_preserves_earlier_results(
    spark, tmp_path
):
    first_dir, second_dir = (
        write_tables(
            tmp_path / vehicle_id, hub_envelopes=[make_envelope(1, reading(vehicle_id))]
        )
        for vehicle_id in "AB"
    )
    first_result_df = discover_jobs()["hub_to_views_stream"](spark, str(first_dir))
    assert_rows_equal(
        discover_jobs()["hub_late_catch_up"](spark, str(second_dir)).select(
            "vehicle_id"
        ),
        [("B",)],
    )
    assert_rows_equal(
        spark.table("gold.v_vehicle_speed_5min").select("vehicle_id"), [("A",)]
    )
    discover_jobs()["hub_to_views_stream"](spark, str(second_dir))
    assert_rows_equal(first_result_df.select("vehicle_id"), [("A",)])


@pytest.fixture
def zone(spark) -> str:
    """Return the --conf value that stops the CLI from switching the test session's time zone to UTC."""
    return f"spark.sql.session.timeZone={spark.conf.get('spark.sql.session.timeZone')}"


def test_cli_lists_all_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_jobs()
    )


def test_cli_runs_job_and_pipeline(spark, tmp_path, zone):
    data_dir = write_tables(
        tmp_path / "data",
        hub_envelopes=[make_envelope(1, reading()), make_envelope(4, None)],
    )

    main(
        [
            "run",
            "hub_sequence_gaps",
            "--data",
            str(data_dir),
            "--output",
            str(tmp_path / "gaps"),
            "--conf",
            zone,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "gaps")).select("lost_messages"), [(2,)]
    )

    hub_dir = str(data_dir / "hub_envelopes.parquet")
    main(
        [
            "pipeline",
            "--files",
            hub_dir,
            "--base",
            str(tmp_path / "base"),
            "--schema",
            "cli",
            "--conf",
            zone,
        ]
    )
    main(
        [
            "pipeline",
            "--publish",
            "--base",
            str(tmp_path / "base"),
            "--schema",
            "elsewhere",
            "--conf",
            zone,
        ]
    )
    for schema in ("cli", "elsewhere"):
        assert_rows_equal(
            spark.table(f"{schema}.v_vehicle_speed_5min"), [("V1", 50, at(0), at(5), 5)]
        )

    with pytest.raises(SystemExit, match="takes no --work"):
        main(
            [
                "run",
                "hub_sequence_gaps",
                "--data",
                str(data_dir),
                "--work",
                str(tmp_path),
            ]
        )
    with pytest.raises(SystemExit, match="needs --files"):
        main(["pipeline", "--base", str(tmp_path / "base")])


def test_cli_sets_allowed_lateness(spark, tmp_path, zone):
    location_args = [
        "--files",
        str(tmp_path / "hub"),
        "--base",
        str(tmp_path / "base"),
        "--schema",
        "patient",
    ]
    for minutes in ([41], [10, 12]):
        send_messages(tmp_path / "hub", *minutes)
        main(["pipeline", *location_args, "--lateness", "30", "--conf", zone])
    windows_df = spark.table("patient.v_vehicle_event_count_5min").select(
        "window_start", "event_count"
    )
    assert_rows_equal(windows_df, [(at(10), 1), (at(40), 1)])


def test_cli_reads_custom_streaming_source(spark, tmp_path, zone):
    records = [("3", 17, at(1), make_envelope(17, reading())["body"])]

    class InMemoryStreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return iter(records[start["read"] :]), {"read": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(records[start["read"] : end["read"]])

    class OtherHub(DataSource):
        def schema(self):
            return "shard string, sequence_number long, enqueued_time timestamp, payload binary"

        def simpleStreamReader(self, schema):
            return InMemoryStreamReader()

    spark.dataSource.register(OtherHub)
    source_args = [
        "--source",
        "OtherHub",
        "--column",
        "hub_partition=shard",
        "--column",
        "body=payload",
    ]
    main(
        [
            "pipeline",
            *source_args,
            "--layers",
            "bronze",
            "--base",
            str(tmp_path),
            "--conf",
            zone,
        ]
    )
    bronze_df = spark.read.parquet(str(tmp_path / "bronze"))
    assert_rows_equal(
        bronze_df.select("hub_partition", "sequence_number", "vehicle_id"),
        [(3, 17, "V1")],
    )
