"""A Parquet table that supports merges and overwrites with snapshot isolation for concurrent readers."""

import json
import logging
import time
from collections import deque
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import DateType, StructType

from tachoflow.folder import Folder, OwnFolder
from tachoflow.functions.time import DAY, HOUR, period_label, utc_midnight
from tachoflow.operators.skew import get_broadcast_threshold, estimate_row_bytes
from tachoflow.operators.upsert import upsert
from tachoflow.schemas import conform_to_schema
from tachoflow.session import cached, create_small_df, scoped_settings

log = logging.getLogger(__name__)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Each task writes one file per period it has rows for. Up to this many periods, an extra shuffle is not worthwhile.
FEW_PERIODS = 4
# Every period incurs per-file overhead regardless of size, so spread many small periods across all cores.
PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"
}


@dataclass(frozen=True)
class Version:
    """The manifest of a table version: each period's directory and the last named batch committed."""

    layout: str
    number: int = 0
    batch: str | None = None
    folders: dict[str, str] = field(default_factory=dict)

    @property
    def file(self) -> str:
        """The manifest file name under `versions/`, zero-padded to sort in version order."""
        return f"{self.number:012d}.json"

    @property
    def paths(self) -> set[str]:
        """All paths used by this version, relative to the table root."""
        write_dirs = {rel_path.rpartition("/")[0] for rel_path in self.folders.values()}
        return {*self.folders.values(), *write_dirs, f"versions/{self.file}"}


class SnapshotTable:
    """A copy-on-write table partitioned by period, where each commit rewrites only the affected partitions.

    Parquet has no MERGE, and overwriting in place exposes partial writes to readers. Each commit therefore
    writes its partitions to new directories under `data/`, then publishes a numbered manifest of the current
    directories under `versions/`. Readers use the latest manifest, so commits are atomic. Only one writer is
    supported at a time; a commit that loses a race to another fails and leaves the table unchanged.

    Args:
        by: Column from which each row's period is derived. If omitted, all rows share one partition.
        span: Period length for a timestamp or date column, or an integer number of hash buckets for a key
            column. Cannot be changed once the table has been written.
        retention: How long superseded directories are kept for in-flight readers. Only directories written
            by this instance are ever deleted; `unused_folders` lists those left by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        by: str | None = None,
        span: timedelta | int = DAY,
        retention: timedelta = HOUR,
    ):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)
        self._has_periods = by is not None
        self._period, self._layout = _partition_spec(schema, by, span)
        self._versions = self.folder / "versions"
        self._retention = retention
        self._own: dict[str, OwnFolder] = {}
        self._replaced: deque[tuple[float, OwnFolder]] = deque()

    def create(self) -> None:
        """Ensure an initial version and a permanent schema-only file exist, so the table can be read by path."""
        if not (schema_dir := self.folder / "data/write=columns/period=none").exists():
            staging = self.folder.fresh("_draft-")
            create_small_df(self.spark, [], self.schema).coalesce(1).write.parquet(
                staging.path
            )
            staging.move_to(schema_dir)
        if self.is_new():
            self._publish(self._current(), {})

    def is_new(self) -> bool:
        """Return True if no version has been committed yet."""
        return self._current().number == 0

    def check_layout(self) -> None:
        """Raise if the existing table has a different partition layout."""
        self._current()

    def locations(self) -> dict[str, str]:
        """Return the current directory of each period."""
        return {
            period: f"{self.folder.path}/{rel_path}"
            for period, rel_path in self._current().folders.items()
        }

    def unused_folders(self) -> list[str]:
        """List partition directories outside the current version. Safe to delete when no reader or writer is active."""
        return sorted(
            set(self.folder.matches("data/write=w*/period=*"))
            - set(self.locations().values())
        )

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `periods`. An unwritten table reads as empty."""
        return self._read(self._current(), periods)

    def periods_of(self, df: DataFrame) -> dict[str, int]:
        """Return the estimated size in bytes of each period in `df`."""
        return dict(
            df.groupBy(self._period).agg(F.sum(estimate_row_bytes(df))).collect()
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        base_version = self._current()
        self._publish(base_version, self._write(df))

    def replace_periods(self, df: DataFrame) -> None:
        """Overwrite only the periods present in `df` (dynamic partition overwrite)."""
        base_version = self._current()
        self._publish(base_version, base_version.folders | self._write(df))

    def drop_periods(self, periods: Collection[str]) -> None:
        """Drop the given periods without scanning any rows."""
        base_version = self._current()
        self._publish(
            base_version,
            {
                period: rel_path
                for period, rel_path in base_version.folders.items()
                if period not in periods
            },
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: MergeFunction,
        batch_name: str | None = None,
    ) -> None:
        """Replace the periods present in `updates_df` with `merge_fn(existing_df, updates_df)`."""
        with cached(conform_to_schema(updates_df, self.schema)) as conformed_df:
            if periods := self.periods_of(conformed_df):
                self.rewrite(
                    periods,
                    lambda existing_df: merge_fn(existing_df, conformed_df),
                    batch_name,
                )

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        period_sizes: Mapping[str, int] | None = None,
    ) -> None:
        """Upsert rows by key. `updates_df` should be cached; pass its `periods_of` result if already computed."""
        if period_sizes := (
            self.periods_of(updates_df) if period_sizes is None else period_sizes
        ):
            should_broadcast = sum(period_sizes.values()) <= get_broadcast_threshold(
                self.spark
            )
            self.rewrite(
                period_sizes,
                lambda existing_df: upsert(
                    existing_df, updates_df, keys, should_broadcast
                ),
            )

    def rewrite(
        self,
        periods: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        batch_name: str | None = None,
    ) -> None:
        """Atomically rewrite the given periods by applying `transform` to their rows.

        Passing `batch_name` makes retries idempotent: the rewrite is skipped if it matches the last committed name.
        """
        base_version = self._current()
        if batch_name is None or batch_name != base_version.batch:
            unchanged_dirs = {
                period: rel_path
                for period, rel_path in base_version.folders.items()
                if period not in periods
            }
            new_dirs = self._write(
                transform(self._read(base_version, periods)),
                regroup=len(periods) > FEW_PERIODS,
            )
            self._publish(base_version, unchanged_dirs | new_dirs, batch_name)

    def clean_up(self, retention: timedelta = timedelta(0)) -> None:
        """Delete paths written by this instance that were superseded at least `retention` ago."""
        while (
            self._replaced
            and time.monotonic() - self._replaced[0][0] >= retention.total_seconds()
        ):
            self._replaced.popleft()[1].discard()

    def _current(self) -> Version:
        latest_file = self._versions.last_name("*.json")
        version = (
            Version(**json.loads(self._versions.read_text(latest_file)))
            if latest_file
            else Version(self._layout)
        )
        if version.layout != self._layout:
            raise ValueError(
                f"{self.folder.path} is laid out by {version.layout}, not by {self._layout}"
            )
        return version

    def _read(self, version: Version, periods: Collection[str] | None) -> DataFrame:
        rel_paths = [
            rel_path
            for period, rel_path in version.folders.items()
            if periods is None or period in periods
        ]
        if not rel_paths:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.folder.path}/{rel_path}" for rel_path in rel_paths]
        )

    def _write(self, df: DataFrame, regroup: bool = True) -> dict[str, str]:
        """Write new partition directories. `regroup` rebalances by period to avoid small files and split large periods."""
        target = self.folder.fresh("data/write=w")
        output_df = conform_to_schema(df, self.schema).withColumn(
            "period", self._period
        )
        if regroup := regroup and self._has_periods:
            output_df = output_df.hint("rebalance", "period")
        with scoped_settings(
            df.sparkSession, PARALLEL_WRITE_SETTINGS if regroup else {}
        ):
            output_df.write.partitionBy("period").parquet(target.path)
        self._claim(target)
        return {
            period: self._claim(target / f"period={period}")
            for period in target.partition_values("period")
        }

    def _publish(
        self,
        base_version: Version,
        period_dirs: dict[str, str],
        batch_name: str | None = None,
    ) -> None:
        new_version = Version(
            self._layout,
            base_version.number + 1,
            batch_name or base_version.batch,
            period_dirs,
        )
        self._claim(
            self._versions.publish_text(
                new_version.file, json.dumps(asdict(new_version))
            )
        )
        log.info("published version %d of %s", new_version.number, self.folder.path)
        superseded_paths = sorted(
            (base_version.paths - new_version.paths) & self._own.keys(), reverse=True
        )
        self._replaced.extend(
            (time.monotonic(), self._own.pop(rel_path)) for rel_path in superseded_paths
        )
        self.clean_up(self._retention)

    def _claim(self, location: OwnFolder) -> str:
        """Track a path as owned by this instance and return it relative to the table root."""
        rel_path = location.path.removeprefix(f"{self.folder.path}/")
        self._own[rel_path] = location
        return rel_path


def _partition_spec(
    schema: StructType, column: str | None, span: timedelta | int
) -> tuple[Column, str]:
    """Return the partition expression and a description of the layout."""
    if column is None:
        return lit("current"), "one period"
    if isinstance(span, int):
        return (
            pmod(xxhash64(column), lit(span)).cast("string"),
            f"{column} in {span} buckets",
        )
    is_date = schema[column].dataType == DateType()
    label = period_label(utc_midnight(column) if is_date else column, span)
    return label, f"{column} in periods of {span.total_seconds():.0f} seconds"
