"""Test streaming queries across runs: late data, restarts, batch replay and state recovery."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from tachoflow.functions.time import EPOCH, HOUR, to_micros
from tachoflow.operators.metrics import build_aggregates, aggregate_by_window
from tachoflow.plans import get_reference_sql
from tachoflow.plans.monitoring.alerts import (
    overheat_alert_stream,
    producer_silence_stream,
)
from tachoflow.plans.replays.sizing import stream_health_report
from tachoflow.plans.replays.steady_feed import feed_hourly
from tachoflow.schemas import (
    BRONZE_SCHEMA,
    GOLD_ALL_SCHEMA,
    GOLD_SPEED_SCHEMA,
    GOLD_TEMP_SCHEMA,
    SILVER_SCHEMA,
)
from tachoflow.session import scoped_settings
from tachoflow.sinks.append import AppendTable
from tachoflow.sinks.gold import GoldTables
from tachoflow.sources.tables import read_parquet_dir, stream_parquet_dir
from tachoflow.streaming.cooling import hot_while_slow
from tachoflow.streaming.health import get_watermark
from tachoflow.streaming.latest_state import latest_state_table, start_latest_state
from tachoflow.streaming.layers import (
    SILVER_STREAM,
    get_silver_state_store,
    start_gold,
    start_silver,
)
from tachoflow.streaming.overheat import OverheatAlerts
from tachoflow.streaming.reject_rates import RejectRates
from tachoflow.streaming.runner import CLUSTER_SETTINGS, Runner
from tachoflow.streaming.silences import GatewayOutages
from tachoflow.streaming.windows import (
    SESSION_SCHEMA,
    UPDATE_FEED_SCHEMA,
    start_closed_windows,
    start_sessions,
    start_sliding_windows,
    start_update_feed,
)
from tests.compare import assert_rows_equal, run_sql
from tests.samples import (
    at,
    make_bronze_df,
    make_silver_row,
    append_parquet_file,
    reading,
    make_silver_df,
    window,
    write_tables,
)


class StreamHarness:
    """Runs a streaming query once per input delivery, reusing the same checkpoint."""

    def __init__(self, spark, base_dir: Path, schema, start):
        self.inbox = base_dir / "inbox"
        self.folder, self.schema = base_dir, schema
        self.start = lambda: start(
            Runner(str(base_dir)), stream_parquet_dir(spark, str(self.inbox), schema)
        )

    def deliver(self, *rows):
        append_parquet_file(self.inbox, rows, self.schema)
        return self.run()

    def run(self):
        query = self.start()
        query.awaitTermination()
        return query

    def lose_progress(self, batches: int):
        """Roll back the last `batches` micro-batches in the checkpoint, simulating a crash after the first was written to the sink."""
        (checkpoint_dir,) = (self.folder / "checkpoints").iterdir()
        for log_name, num_to_delete in (("commits", batches), ("offsets", batches - 1)):
            batch_ids = sorted(
                int(file.name) for file in (checkpoint_dir / log_name).glob("[0-9]*")
            )
            for batch_id in batch_ids[len(batch_ids) - num_to_delete :]:
                (checkpoint_dir / log_name / str(batch_id)).unlink()
                (checkpoint_dir / log_name / f".{batch_id}.crc").unlink(missing_ok=True)


def test_silver_preserves_watermark_and_dedup_state_across_runs(spark, tmp_path):
    silver = AppendTable(spark, str(tmp_path / "silver"), SILVER_SCHEMA)
    harness = StreamHarness(
        spark,
        tmp_path,
        BRONZE_SCHEMA,
        lambda runner, df: start_silver(runner, df, silver),
    )
    epoch_time = datetime(1970, 1, 1, tzinfo=UTC)
    first_query = harness.deliver(
        *[reading(event_time=ts) for ts in (epoch_time, at(0), at(15), at(20))]
    )
    harness.lose_progress(batches=1)
    harness.run()
    assert get_silver_state_store(spark, Runner(str(tmp_path))).memory.rows == 2
    harness.deliver(
        reading(event_time=at(15), speed_kmph=1, ingestion_time=at(59)),
        reading(event_time=at(10), speed_kmph=2),
        reading(event_time=at(10, 0.001), speed_kmph=3),
        reading(event_time=at(90), speed_kmph=0),
    )
    assert (
        first_query.name == SILVER_STREAM
        and not first_query.lastProgress.stateOperators
    )
    assert_rows_equal(
        silver.read().select("event_time", "speed_kmph"),
        [(epoch_time, 50), (at(0), 50), (at(15), 50), (at(20), 50), (at(10, 0.001), 3)],
    )


@pytest.mark.parametrize(
    "state_settings",
    [{}, CLUSTER_SETTINGS],
    ids=["state in memory", "state in RocksDB"],
)
def test_gold_accepts_late_readings_only_for_open_windows(
    spark, tmp_path, state_settings
):
    gold = GoldTables.per_metric(spark, str(tmp_path / "gold"))
    harness = StreamHarness(
        spark, tmp_path, SILVER_SCHEMA, lambda runner, df: start_gold(runner, df, gold)
    )
    on_time_rows = [
        make_silver_row(event_time=ts, speed_kmph=10) for ts in (at(6), at(11), at(22))
    ]
    with scoped_settings(spark, state_settings):
        first_query = harness.deliver(*on_time_rows)
        harness.lose_progress(batches=2)
        open_window_row = make_silver_row(event_time=at(10), speed_kmph=30)
        harness.run()
        harness.deliver(make_silver_row(event_time=at(9, 59)), open_window_row)

    assert first_query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert_rows_equal(
        gold.read(),
        aggregate_by_window(
            make_silver_df(spark, [*on_time_rows, open_window_row]), build_aggregates()
        ),
    )


def test_window_is_appended_once_on_close(spark, tmp_path):
    output_path = str(tmp_path / "closed")
    harness = StreamHarness(
        spark,
        tmp_path,
        SILVER_SCHEMA,
        lambda runner, df: start_closed_windows(runner, df, output_path),
    )
    harness.deliver(
        make_silver_row(event_time=at(1)),
        make_silver_row(event_time=at(6)),
        make_silver_row(event_time=at(15)),
    )
    assert_rows_equal(
        read_parquet_dir(spark, output_path, GOLD_ALL_SCHEMA).select(
            "window_start", "event_count"
        ),
        [(at(0), 1)],
    )
    harness.deliver(
        make_silver_row(event_time=at(7)), make_silver_row(event_time=at(20))
    )
    assert_rows_equal(
        read_parquet_dir(spark, output_path, GOLD_ALL_SCHEMA).select(
            "window_start", "event_count"
        ),
        [(at(0), 1), (at(5), 2)],
    )


def test_open_session_continues_after_restart(spark, tmp_path):
    output_path = str(tmp_path / "sessions")
    harness = StreamHarness(
        spark,
        tmp_path,
        SILVER_SCHEMA,
        lambda runner, df: start_sessions(runner, df, output_path),
    )
    harness.deliver(make_silver_row(event_time=at(0)))
    harness.deliver(
        make_silver_row(event_time=at(10), engine_temp_c=100),
        make_silver_row("V2", at(30)),
    )
    assert_rows_equal(
        read_parquet_dir(spark, output_path, SESSION_SCHEMA),
        [("V1", at(0), at(20), 2, 1, 50, 50)],
    )


def test_session_can_precede_or_span_unix_epoch(spark, tmp_path):
    output_path = str(tmp_path / "sessions")
    minute = timedelta(minutes=1)
    harness = StreamHarness(
        spark,
        tmp_path,
        SILVER_SCHEMA,
        lambda runner, df: start_sessions(runner, df, output_path),
    )
    harness.deliver(
        *[make_silver_row(event_time=EPOCH + n * minute) for n in (-60, -1, 1)],
        make_silver_row(),
    )
    sessions_df = read_parquet_dir(spark, output_path, SESSION_SCHEMA).select(
        "session_start", "session_end"
    )
    assert_rows_equal(
        sessions_df,
        [
            (EPOCH - 60 * minute, EPOCH - 50 * minute),
            (EPOCH - minute, EPOCH + 11 * minute),
        ],
    )


def test_update_feed_is_idempotent_on_replay(spark, tmp_path):
    feed = AppendTable(spark, str(tmp_path / "feed"), UPDATE_FEED_SCHEMA)
    harness = StreamHarness(
        spark,
        tmp_path,
        SILVER_SCHEMA,
        lambda runner, df: start_update_feed(runner, df, feed, HOUR),
    )
    harness.deliver(make_silver_row(event_time=at(1)))
    harness.lose_progress(batches=2)
    harness.deliver(make_silver_row(event_time=at(2), ingestion_time=at(120)))
    assert_rows_equal(
        feed.read().select("delivery_start", "event_count"), [(at(60), 1), (at(120), 2)]
    )


def test_late_reading_updates_only_open_sliding_windows(spark, tmp_path):
    gold = GoldTables.combined(spark, str(tmp_path), "sliding")
    window_duration = timedelta(minutes=15)
    harness = StreamHarness(
        spark,
        tmp_path,
        SILVER_SCHEMA,
        lambda runner, df: start_sliding_windows(runner, df, gold, window_duration),
    )
    harness.deliver(make_silver_row("V2", at(20)))
    harness.deliver(make_silver_row("V1", at(1)))
    assert_rows_equal(
        gold.read().where("vehicle_id = 'V1'").select("window_start", "window_end"),
        [(at(0), at(15))],
    )


def test_batch_rewrites_only_affected_vehicle_buckets(spark, tmp_path):
    table = latest_state_table(spark, str(tmp_path / "state"))
    harness = StreamHarness(
        spark,
        tmp_path,
        SILVER_SCHEMA,
        lambda runner, df: start_latest_state(runner, df, table),
    )
    harness.deliver(*[make_silver_row(f"V{n}") for n in range(100)])
    harness.deliver(make_silver_row("V7", at(1)))
    assert (
        len(table.locations()) > 10
        and len(table.unused_folders()) == 1
        and table.read().count() == 100
    )


def test_older_reading_does_not_overwrite_latest_state(spark, tmp_path):
    table = latest_state_table(spark, str(tmp_path / "state"))
    harness = StreamHarness(
        spark,
        tmp_path,
        SILVER_SCHEMA,
        lambda runner, df: start_latest_state(runner, df, table),
    )
    harness.deliver(
        make_silver_row(
            event_time=at(600), speed_kmph=70, is_geo_valid=False, fuel_level_pct=255.0
        )
    )
    harness.deliver(
        make_silver_row(
            event_time=at(0), latitude=1.0, longitude=2.0, fuel_level_pct=3.0
        )
    )
    harness.lose_progress(batches=1)
    harness.run()
    assert_rows_equal(table.read(), [("V1", at(600), 70, 90, at(0), 1, 2, 3, 2)])


def test_reject_counts_accumulate_without_double_counting_replays(spark, tmp_path):
    reject_rates = RejectRates(spark, str(tmp_path / "rates"))
    harness = StreamHarness(spark, tmp_path, BRONZE_SCHEMA, reject_rates.start)
    harness.deliver(*[reading(producer_id=None)] * 4)
    harness.deliver(*[reading(producer_id=None, speed_kmph=0)] * 6)
    harness.lose_progress(batches=1)
    harness.run()
    assert_rows_equal(reject_rates.alerts(), [(None, at(60), at(65), 10, 6, 0.6)])


def test_hot_and_slow_windows_join_regardless_of_arrival_order(spark, tmp_path):
    temperature_dir = tmp_path / "temperatures"
    speed_dir = tmp_path / "speeds"
    output_path = str(tmp_path / "pairs")
    for hot_vehicle_id, slow_vehicle_id in (("V1", "V2"), ("V2", "V1")):
        append_parquet_file(
            temperature_dir,
            [window(hot_vehicle_id, 0, max_engine_temp=100.0)],
            GOLD_TEMP_SCHEMA,
        )
        append_parquet_file(
            speed_dir, [window(slow_vehicle_id, 0, avg_speed=39.0)], GOLD_SPEED_SCHEMA
        )
        streams = stream_parquet_dir(
            spark, str(temperature_dir), GOLD_TEMP_SCHEMA
        ), stream_parquet_dir(spark, str(speed_dir), GOLD_SPEED_SCHEMA)
        Runner(str(tmp_path)).to_files(
            "pairs", hot_while_slow(*streams), output_path
        ).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(output_path).select("vehicle_id"), [("V1",), ("V2",)]
    )


def test_unmatched_windows_are_evicted_from_state_when_no_engine_is_hot(
    spark, tmp_path
):
    temperature_dir = tmp_path / "temperatures"
    speed_dir = tmp_path / "speeds"
    output_path = str(tmp_path / "pairs")
    pre_epoch_minutes = (EPOCH - at(60)) / timedelta(minutes=1)
    for window_starts, max_temp in (
        ([pre_epoch_minutes, 0], 100.0),
        (range(5, 600, 5), 80.0),
    ):
        append_parquet_file(
            temperature_dir,
            [window("V1", start, max_engine_temp=max_temp) for start in window_starts],
            GOLD_TEMP_SCHEMA,
        )
        append_parquet_file(
            speed_dir,
            [window("V1", start, avg_speed=10.0) for start in window_starts],
            GOLD_SPEED_SCHEMA,
        )
        streams = stream_parquet_dir(
            spark, str(temperature_dir), GOLD_TEMP_SCHEMA
        ), stream_parquet_dir(spark, str(speed_dir), GOLD_SPEED_SCHEMA)
        query = Runner(str(tmp_path)).to_files(
            "pairs", hot_while_slow(*streams), output_path
        )
        query.awaitTermination()
    assert get_watermark(query.lastProgress) == to_micros(at(590) - EPOCH)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert_rows_equal(
        spark.read.parquet(output_path).select("window_start"),
        [(at(pre_epoch_minutes),), (at(0),)],
    )


def test_alerts_are_independent_of_batch_boundaries(spark, tmp_path, finely_cut):
    rng = random.Random(3)
    rows = [
        make_silver_row(
            rng.choice("ABC"), at(n), engine_temp_c=rng.choice([90, 97, 100, 104, 110])
        )
        for n in range(150)
    ]
    alerts = OverheatAlerts(spark, str(tmp_path / "alerts"))
    for batch in (rows[:61], rows[61:65], rows[61:65], rows[65:]):
        alerts.take(
            make_silver_df(spark, batch).select(
                "vehicle_id", "event_time", "engine_temp_c"
            )
        )
    expected = run_sql(
        get_reference_sql(overheat_alert_stream),
        write_tables(tmp_path / "data", silver_readings=rows),
    )
    assert expected.num_rows > 5
    assert_rows_equal(alerts.read(), expected)


def test_alerts_are_independent_of_batch_order(spark, tmp_path):
    rng = random.Random(7)
    temperatures = {
        "A": [90, 97, 100, 104, 110],
        "B": [90, 97, 100, 104, 110],
        "never cool": [97, 100, 101],
    }
    rows = [
        make_silver_row(v, at(20 * n), engine_temp_c=rng.choice(temperatures[v]))
        for v in temperatures
        for n in range(50)
    ]
    late_rows = rng.sample(rows[:20], 8) + rows[-3:-1]
    on_time_rows = [row for row in rows if row not in late_rows]
    data_dir = write_tables(tmp_path / "data")
    for batch in (on_time_rows[1::2], on_time_rows[::2], late_rows[8:], late_rows[:8]):
        append_parquet_file(data_dir / "silver_readings.parquet", batch, SILVER_SCHEMA)
        alerts_df = overheat_alert_stream(spark, str(data_dir), str(tmp_path / "work"))
        assert_rows_equal(
            alerts_df, run_sql(get_reference_sql(overheat_alert_stream), data_dir)
        )


def test_late_readings_can_raise_and_retract_alert(spark, tmp_path):
    alerts = OverheatAlerts(spark, str(tmp_path / "alerts"))
    harness = StreamHarness(spark, tmp_path, SILVER_SCHEMA, alerts.start)
    harness.deliver(
        make_silver_row(event_time=at(1), engine_temp_c=100),
        make_silver_row(event_time=at(3), engine_temp_c=103),
    )
    harness.deliver(make_silver_row(event_time=at(2), engine_temp_c=110))
    assert_rows_equal(alerts.read(), [("V1", at(3), None, 1, 103)])
    harness.deliver(make_silver_row(event_time=at(2, 30), engine_temp_c=97))
    assert_rows_equal(alerts.read(), [])


def test_gateway_outages_are_independent_of_batch_order(spark, tmp_path):
    rng = random.Random(5)
    minutes = [rng.randrange(13 * 60, 15 * 60) for _ in range(40)]
    rows = [
        reading(
            producer_id=rng.choice(["a", "b", "c", None]), ingestion_time=at(minute)
        )
        for minute in minutes
    ]
    outages = GatewayOutages(spark, str(tmp_path / "silences"))
    for batch in (rows[:15], rows[15:30], rows[:15], rows[30:]):
        outages.take(make_bronze_df(spark, batch))
    expected = run_sql(
        get_reference_sql(producer_silence_stream),
        write_tables(tmp_path / "data", bronze_readings=rows),
    )
    assert_rows_equal(outages.read(), expected)


def test_files_listed_and_rewritten_per_delivery_stay_bounded_as_silver_grows(
    spark, tmp_path
):
    rows = [
        make_silver_row(event_time=at(60 * hour), ingestion_time=at(60 * hour + 1))
        for hour in range(9)
    ]
    metrics_pdf = (
        feed_hourly(make_silver_df(spark, rows), str(tmp_path), segment_deliveries=3)
        .orderBy("delivery_start")
        .toPandas()
    )
    assert metrics_pdf.listed_files.tolist() == [1, 2, 3, 4, 2, 3, 4, 2, 3]
    assert (
        set(metrics_pdf.read_rows) == set(metrics_pdf.written_files) == {1}
        and metrics_pdf.duration_ms.min() > 0
    )
    assert (
        AppendTable(spark, str(tmp_path / "silver"), SILVER_SCHEMA).read().count() == 9
    )


def test_health_report_handles_watermark_beyond_year_9999():
    progress = SimpleNamespace(eventTime={"watermark": "+10000-01-01T00:00:00.000Z"})
    assert (
        get_watermark(progress)
        == to_micros(datetime.max.replace(tzinfo=UTC) - EPOCH) + 1
    )


def test_health_report_accounts_for_every_row(spark, tmp_path):
    rows = [
        make_silver_row(event_time=at(minutes), ingestion_time=at(minutes + 1))
        for minutes in (0, 1, 300)
    ]
    data_dir = write_tables(tmp_path, bronze_readings=rows, silver_readings=rows)
    report_df = stream_health_report(spark, str(data_dir))
    non_empty_batches_df = report_df.where("input_rows > 0").select(
        "input_rows", "backlog_rows", "watermark"
    )
    assert_rows_equal(non_empty_batches_df, [(2, 1, None), (1, 0, at(-9))] * 2)
    assert report_df.where(
        "duration_ms <= 0 OR state_rows <= 0 OR state_bytes <= 0"
    ).isEmpty()
