"""A Parquet table with exactly-once appends from both streaming and batch jobs."""

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.types import StructType

from tachoflow.folder import Folder, OwnFolder
from tachoflow.functions.time import period_label
from tachoflow.schemas import conform_to_schema
from tachoflow.session import create_small_df
from tachoflow.sources.tables import stream_parquet_dir

log = logging.getLogger(__name__)

LOADS_PER_SEGMENT = 500
LOAD_NUMBER_DIGITS = 10


class Load(NamedTuple):
    """A committed append: its sequence number, name (the idempotency key) and directory."""

    number: int
    name: str
    path: str


class AppendTable:
    """A single-writer table of numbered loads, stored as `segment=<first load number>/load=<number>-<name>`.

    Spark's file sink hides files added by batch jobs from readers and does not support deletes. This table
    stages each load and commits it with an atomic rename. Retrying a recent load under the same name is a
    no-op. Segments let the writer and streaming readers list only the latest loads.

    Args:
        by: Timestamp column used to partition each load by UTC day, so old days can be dropped without a rewrite.
        segment_loads: Maximum number of loads per segment.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        by: str | None = None,
        segment_loads: int = LOADS_PER_SEGMENT,
    ):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)
        self.folder.create()
        self._day = period_label(by) if by else lit("any")
        self._segment_loads = segment_loads
        self._own_loads: set[str] = set()

    def append(self, df: DataFrame, name: str | None = None) -> Load | None:
        """Append `df` as one load and return the load, or None if it is empty. Raise on a schema mismatch.

        `df` is evaluated even for a duplicate load, because a streaming query commits its state during evaluation.
        """
        with self._staged(df) as staging:
            return self.adopt(staging, name)

    def adopt(self, source_dir: Folder, name: str | None = None) -> Load | None:
        """Commit a fully written directory of `day=` partitions by renaming it. Skip empty or duplicate loads."""
        name, segments = name or uuid.uuid4().hex, self.segments()[-2:] or [0]
        recent_loads = self.loads(since=segments[0])
        if existing := next((load for load in recent_loads if load.name == name), None):
            log.info("passed over a repeat of %s", existing.path)
            return existing
        number = recent_loads[-1].number + 1 if recent_loads else segments[-1]
        segment = (
            segments[-1] if number - segments[-1] < self._segment_loads else number
        )
        return self._place(source_dir, segment, number, name)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all loads with `df`. Safe to retry if interrupted, but not safe with concurrent readers."""
        with self._staged(df) as staging:
            loads = self.loads()
            number = loads[-1].number + 1 if loads else 0
            self._place(staging, number, number, uuid.uuid4().hex)
        for load in loads:
            self.remove(load.path)

    def remove(self, path: str) -> None:
        """Remove a load, or part of one, from the table.

        Data written by this instance is deleted. Anything else is moved under `_removed` for its owner to delete.
        """
        load_match = re.fullmatch(
            rf"({re.escape(self.folder.path)}/segment=\d+/load=[^/]+)(/.*)?", path
        )
        if not load_match:
            raise ValueError(f"{path} is no part of a load of {self.folder.path}")
        if load_match[1] in self._own_loads:
            OwnFolder(self.spark, path).discard()
        else:
            trash_dir = self.folder.fresh("_removed/")
            Folder(self.spark, path).move_to(trash_dir)
            log.warning(
                "%s was written by an earlier run, and waits in %s to be deleted",
                path,
                trash_dir.path,
            )

    def is_new(self) -> bool:
        """Return True if no rows have ever been written to the table."""
        return not self.segments()

    def segments(self) -> list[int]:
        """Return the first load number of each segment."""
        return [int(number) for number in self.folder.partition_values("segment")]

    def loads(self, since: int = 0) -> list[Load]:
        """Return loads numbered `since` or higher, in order, listing only the segments that can contain them."""
        segments, loads = self.segments(), []
        for segment in segments[
            max(sum(start <= since for start in segments) - 1, 0) :
        ]:
            segment_dir = self.folder / f"segment={segment:0{LOAD_NUMBER_DIGITS}d}"
            for value in segment_dir.partition_values("load"):
                number, _, name = value.partition("-")
                loads.append(
                    Load(int(number), name, f"{segment_dir.path}/load={value}")
                )
        return [load for load in loads if load.number >= since]

    def read(self, loads: list[Load] | None = None) -> DataFrame:
        """Read the whole table, or only the given loads."""
        paths = [self.folder.path] if loads is None else [load.path for load in loads]
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return (
            reader.parquet(*paths)
            if paths
            else create_small_df(self.spark, [], self.schema)
        )

    def read_with_load(self) -> DataFrame:
        """Read the whole table, adding a `load` column with the name of each row's load."""
        return self.read().withColumn(
            "load", regexp_extract("_metadata.file_path", r"/load=\d+-([^/]+)/day=", 1)
        )

    @staticmethod
    def pattern(first_segment: int = 0) -> str:
        """Build a glob pattern matching `first_segment` and all later segments, including future ones."""
        digits = f"{first_segment:0{LOAD_NUMBER_DIGITS}d}"
        later_globs = [
            f"{digits[:i]}[{int(digit) + 1}-9]*"
            for i, digit in enumerate(digits)
            if digit != "9"
        ]
        return f"segment={{{','.join([digits, *later_globs])}}}"

    def stream(self, first_segment: int = 0) -> DataFrame:
        """Stream existing and future loads, starting at `first_segment`."""
        return stream_parquet_dir(
            self.spark, f"{self.folder.path}/{self.pattern(first_segment)}", self.schema
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[Folder]:
        staging = self.folder.fresh("_staging-")
        try:
            conform_to_schema(df, self.schema).withColumn(
                "day", self._day
            ).write.partitionBy("day").parquet(staging.path)
            yield staging
        finally:
            staging.discard()

    def _place(
        self, source_dir: Folder, segment: int, number: int, name: str
    ) -> Load | None:
        if not source_dir.partition_values("day"):
            return None
        target = (
            self.folder
            / f"segment={segment:0{LOAD_NUMBER_DIGITS}d}/load={number:0{LOAD_NUMBER_DIGITS}d}-{name}"
        )
        source_dir.move_to(target)
        if isinstance(source_dir, OwnFolder):
            self._own_loads.add(target.path)
        log.info("appended %s", target.path)
        return Load(number, name, target.path)
