"""Test each job against its reference SQL on sample, edge-case and empty tables."""

import threading
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pyarrow as pa
import pytest

from tachoflow.plans import discover_jobs, get_reference_sql
from tachoflow.session import scoped_settings
from tests.compare import assert_rows_equal, normalized_column_types, run_sql
from tests.samples import LOW_THRESHOLD_SETTINGS, write_edge_case_tables, write_tables

JOBS = discover_jobs()
JOBS_WITH_REFERENCE_SQL = sorted(
    name for name, job in JOBS.items() if get_reference_sql(job)
)
CASES = [
    (tables, name)
    for tables in ("sample", "awkward")
    for name in JOBS_WITH_REFERENCE_SQL
] + [("empty", name) for name in JOBS]

# Small jobs leave most cores idle, so run several concurrently. Jobs that publish the `gold` schema run serially.
MAX_CONCURRENT_JOBS = 5
PUBLISHING_JOBS = {
    name for name in JOBS if name.endswith(("_view", "_views_stream", "_register"))
}

# These columns depend on wall-clock time or file sizes, so they are excluded from the comparison.
COLUMNS_NOT_IN_REFERENCE = {
    "bronze_ingest_stream": ["ingestion_time"],
    "bronze_compact_by_day": ["file_count"],
}


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def folders(data_root, awkward, empty) -> dict[str, Path]:
    return {"sample": data_root / "sf0.01", "awkward": awkward, "empty": empty}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the job for every selected test case, each in its own Spark session."""
    catalog_lock = threading.Lock()

    def run_job(tables: str, name: str) -> pa.Table:
        session = spark.newSession()
        lock = catalog_lock if name in PUBLISHING_JOBS else nullcontext()
        with lock, scoped_settings(
            session, LOW_THRESHOLD_SETTINGS if tables == "awkward" else {}
        ):
            return (
                JOBS[name](session, str(folders[tables]))
                .drop(*COLUMNS_NOT_IN_REFERENCE.get(name, []))
                .toArrow()
            )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (case["tables"], case["name"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_reference_sql(results, folders, tables, name):
    result = results.pop((tables, name)).result()
    if name not in JOBS_WITH_REFERENCE_SQL:
        assert result.num_rows == 0
        return
    expected = run_sql(get_reference_sql(JOBS[name]), folders[tables])
    assert normalized_column_types(result) == normalized_column_types(expected)
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(
    "name",
    [
        "bronze_ingest_stream",
        "silver_curate_stream",
        "gold_all_metrics_stream",
        "gold_tables_register",
        "gold_upsert_batches",
        "bronze_to_gold_backfill",
        "silver_late_backfill",
        "bronze_compact_by_day",
        "vehicle_daily_summary",
        "reject_rate_alert_stream",
    ],
)
def test_rerun_in_same_directory_is_idempotent(spark, awkward, tmp_path, name):
    first_result = JOBS[name](spark, str(awkward), str(tmp_path)).toArrow()
    assert first_result.num_rows > 0
    assert_rows_equal(JOBS[name](spark, str(awkward), str(tmp_path)), first_result)


@pytest.mark.parametrize(
    "name", ["bronze_ingest_stream", "activity_sessions_stream", "trip_summary"]
)
def test_missing_table_raises(spark, tmp_path, name):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        JOBS[name](spark, str(tmp_path))
