"""Spark session setup, the shared scratch directory, and caching and checkpointing helpers."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Unlike the default INT96, this encoding has min/max statistics, so time filters skip row groups.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Listing a few weeks of hourly partitions on the driver is faster than launching a job with one task per directory.
LISTING_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "512"}

SESSION_SETTINGS = {
    **PARQUET_SETTINGS,
    **LISTING_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Several streams in one application generate more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column costs more than planning a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Stack of values for each overridden setting, from the innermost override to the session's original value.
_SCOPED_SETTINGS: dict[tuple[SparkSession, str], list[str | None]] = {}
_SCOPED_SETTINGS_LOCK = threading.Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library's results do not depend on them."""
    builder = SparkSession.builder.appName("tachoflow").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark is in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tachoflow-"))
    return spark.sparkContext.getCheckpointDir()


def new_workspace(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory for the tables and checkpoints of one job run."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def create_small_df(
    spark: SparkSession, records: list[dict], schema: StructType
) -> DataFrame:
    """Create a small DataFrame whose size is known to the optimizer, so joins can broadcast it and avoid a shuffle."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to storage that survives executor loss, truncating its lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings inside the block. The original values are restored once every thread's block exits."""
    with _SCOPED_SETTINGS_LOCK:
        for name, value in settings.items():
            _SCOPED_SETTINGS.setdefault(
                (spark, name), [spark.conf.get(name, None)]
            ).insert(0, value)
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _SCOPED_SETTINGS_LOCK:
            for name, value in settings.items():
                value_stack = _SCOPED_SETTINGS[spark, name]
                value_stack.remove(value)
                if value_stack[0] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value_stack[0])
                if len(value_stack) == 1:
                    del _SCOPED_SETTINGS[spark, name]


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group so that they share cluster resources."""
    if len(items) == 1:
        return [action(items[0])]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
