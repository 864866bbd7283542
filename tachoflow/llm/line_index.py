"""Incremental LSM-style index of a corpus's line hashes, stored as levels of sorted runs.

A run is a Parquet table of `hash`, `n_docs` and `keeper` (the largest id of a document containing the line).
All runs share the same bucketing and sort order, so a batch can be merge-joined without shuffling them. Each
run's directory is named after its batch range. Once a level has `fanout` runs, they are compacted into a
single run at the next level.
"""

import re
import uuid
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, zeroifnull

from tachoflow.folder import Folder, OwnFolder
from tachoflow.llm.blocks import get_shuffle_partitions
from tachoflow.session import scoped_settings

FANOUT = 3

RUN_SCHEMA = "hash binary, n_docs bigint, keeper bigint"
RUN_NAME_PATTERN = re.compile(
    r"run-(?P<first>\d+)-(?P<end>\d+)-level(?P<level>\d+)-buckets(?P<buckets>\d+)-\w+"
)

# Lets a sort-merge join use each bucket file's existing order and skip the sort.
SORTED_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class Run(NamedTuple):
    """A sorted run of per-line document counts for batches `first` (inclusive) to `end` (exclusive)."""

    first: int
    end: int
    level: int
    folder: Folder
    table: str


class LineIndex:
    """A single-writer index over a directory of runs. Reopening the directory resumes from its completed runs.

    Use as a context manager: while open, the runs are registered as external tables in the session catalog.

    Args:
        min_docs: the minimum document count for a line to be common. Must not change for an existing index.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_docs: int, fanout: int = FANOUT
    ):
        if fanout < 2:
            raise ValueError("a compaction must merge at least two runs")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._min_docs, self._fanout = min_docs, fanout
        self._buckets = min(
            get_shuffle_partitions(spark),
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        self.runs: list[Run] = []

    def __enter__(self) -> Self:
        matches = filter(None, map(RUN_NAME_PATTERN.fullmatch, self._folder.names()))
        for match in sorted(matches, key=lambda m: (int(m["first"]), -int(m["end"]))):
            folder = self._folder / match[0]
            if (
                int(match["first"]) == self.batch_count
                and (folder / "_SUCCESS").exists()
            ):
                self._buckets = int(match["buckets"])
                self.runs.append(
                    Run(
                        self.batch_count,
                        int(match["end"]),
                        int(match["level"]),
                        folder,
                        _new_table_name(),
                    )
                )
                self._spark.sql(
                    f"CREATE TABLE {self.runs[-1].table} ({RUN_SCHEMA}) USING parquet "
                    f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self._buckets} BUCKETS LOCATION :path",
                    {"path": folder.path},
                )
        return self

    def __exit__(self, *_exc_info: object) -> None:
        while self.runs:
            self._spark.sql(f"DROP TABLE IF EXISTS {self.runs.pop().table}")

    @property
    def batch_count(self) -> int:
        """The number of indexed batches, which is also the batch to resume from after an interruption."""
        return self.runs[-1].end if self.runs else 0

    def add(self, lines: DataFrame) -> None:
        """Add a batch with the `id` and `hash` of every line. Its documents must not appear in earlier batches.

        The batch is anti-joined against each run to drop lines that are already common and have a larger
        `keeper` id. The remaining rows are written as a new run.
        """
        by_hash = lines.select("hash", "id").distinct().groupBy("hash")
        doc_counts = by_hash.agg(
            count("*").alias("n_docs"), F.max("id").alias("keeper")
        )
        doc_counts = doc_counts.repartition(self._buckets, "hash")
        for run in self.runs:
            common = self._spark.table(run.table).where(col("n_docs") >= self._min_docs)
            existing = common.select(
                col("hash").alias("known"), col("keeper").alias("known_keeper")
            )
            is_redundant = (col("hash") == col("known")) & (
                col("keeper") <= col("known_keeper")
            )
            doc_counts = doc_counts.join(existing.hint("merge"), is_redundant, "anti")
        self.runs.append(
            self._write(doc_counts, self.batch_count, self.batch_count + 1, 0)
        )
        while (
            len(self.runs) >= self._fanout
            and self.runs[-self._fanout].level == self.runs[-1].level
        ):
            self._compact()

    def common_lines(self) -> DataFrame:
        """Return the `hash` and `keeper` of each common line. Consume the result before adding another batch."""
        return (
            self._merged(self.runs)
            .where(col("n_docs") >= self._min_docs)
            .drop("n_docs")
        )

    def _merged(self, runs: list[Run]) -> DataFrame:
        tables = [self._spark.table(run.table) for run in runs] or [
            self._spark.createDataFrame([], RUN_SCHEMA)
        ]
        return reduce(_merge_runs, tables)

    def _compact(self) -> None:
        """Compact the latest `fanout` runs into one. Those written by an earlier session remain on disk, unused."""
        old_runs = self.runs[-self._fanout :]
        merged = self._merged(old_runs).repartition(self._buckets, "hash")
        self.runs[-self._fanout :] = [
            self._write(
                merged, old_runs[0].first, old_runs[-1].end, old_runs[0].level + 1
            )
        ]
        for run in old_runs:
            self._spark.sql(f"DROP TABLE {run.table}")
            if isinstance(run.folder, OwnFolder):
                run.folder.discard()

    def _write(self, doc_counts: DataFrame, first: int, end: int, level: int) -> Run:
        folder = self._folder.fresh(
            f"run-{first}-{end}-level{level}-buckets{self._buckets}-"
        )
        run = Run(first, end, level, folder, _new_table_name())
        with scoped_settings(self._spark, SORTED_SCAN_CONF):
            writer = doc_counts.write.bucketBy(self._buckets, "hash").sortBy("hash")
            writer.saveAsTable(run.table, format="parquet", path=folder.path)
        return run


def _merge_runs(one: DataFrame, other: DataFrame) -> DataFrame:
    """Combine two runs with a sort-merge join, summing `n_docs` and taking the larger `keeper`.

    A union followed by a groupBy gives incorrect results: Spark 4.1 treats a union of bucketed scans as
    partitioned by the bucket key and skips the shuffle, even though it does not co-locate matching buckets.
    """
    joined = one.join(
        other.toDF("hash", "more_docs", "other_keeper").hint("merge"), "hash", "full"
    )
    n_docs = zeroifnull("n_docs") + zeroifnull("more_docs")
    return joined.select(
        "hash",
        n_docs.alias("n_docs"),
        greatest("keeper", "other_keeper").alias("keeper"),
    )


def _new_table_name() -> str:
    return f"line_run_{uuid.uuid4().hex}"
