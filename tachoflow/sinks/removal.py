"""Hard deletes for layer tables: partition expiry and erasure of all data for a vehicle.

Streams must be stopped while these run. A table instance deletes only the files it wrote. Files from earlier runs are
removed from the table but remain in storage; `find_orphaned_dirs` lists the directories their owner must then delete.
"""

import hashlib
import json
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, sha2

from tachoflow.folder import Folder
from tachoflow.functions.time import DAY, EPOCH, UNDATED, to_micros, period_start
from tachoflow.sinks.append import AppendTable
from tachoflow.sinks.snapshot import SnapshotTable

LayerTable = AppendTable | SnapshotTable

MANIFEST_FILE = "_files.json"


def expire_partitions(table: LayerTable, cutoff_date: date) -> None:
    """Drop partitions for UTC days before `cutoff_date`. Removes whole directories without scanning any rows."""

    def is_expired(label: str) -> bool:
        return label != UNDATED and period_start(label) < (
            cutoff_date - EPOCH.date()
        ).days * to_micros(DAY)

    if isinstance(table, AppendTable):
        loads = table.loads()
        for load in loads:
            days = Folder(table.spark, load.path).partition_values("day")
            expired_paths = [
                f"{load.path}/day={day}" for day in days if is_expired(day)
            ]
            # Keep the latest load's directory even if empty, since the next load number is derived from it.
            for path in (
                [load.path]
                if len(expired_paths) == len(days) and load != loads[-1]
                else expired_paths
            ):
                table.remove(path)
    elif periods := set(filter(is_expired, table.locations())):
        table.drop_periods(periods)
        table.clean_up()


def delete_rows(table: LayerTable, condition: Column) -> None:
    """Delete rows matching `condition`, rewriting only the affected files or partitions."""
    should_delete = coalesce(condition, lit(False))
    if isinstance(table, AppendTable):
        _delete_from_files(table, should_delete)
        return
    if periods := table.periods_of(table.read().where(should_delete)):
        table.rewrite(periods, lambda existing_df: existing_df.where(~should_delete))
    table.clean_up()


def find_orphaned_dirs(table: LayerTable) -> list[str]:
    """List directories that no longer belong to the table but may still contain deleted rows."""
    return (
        table.folder.matches("_removed/*")
        if isinstance(table, AppendTable)
        else table.unused_folders()
    )


def _delete_from_files(table: AppendTable, should_delete: Column) -> None:
    """Stage the retained rows of each affected file and write a manifest before swapping the files one at a time."""
    for manifest_path in table.folder.matches(f"_erasing-*/{MANIFEST_FILE}"):
        _swap_files(
            table, Folder(table.spark, manifest_path.removesuffix(f"/{MANIFEST_FILE}"))
        )

    uris = [
        uri
        for (uri,) in table.read()
        .where(should_delete)
        .select("_metadata.file_path")
        .distinct()
        .collect()
    ]
    if not uris:
        return
    paths_by_hash = {
        hashlib.sha256(uri.encode()).hexdigest(): Folder(table.spark, unquote(uri)).path
        for uri in uris
    }
    retained_df = (
        table.spark.read.schema(table.schema)
        .parquet(*paths_by_hash.values())
        .where(~should_delete)
    )
    staging = table.folder.fresh("_erasing-")
    partitioned_df = retained_df.withColumn(
        "file", sha2("_metadata.file_path", 256)
    ).repartition("file")
    partitioned_df.write.option("maxRecordsPerFile", 0).partitionBy("file").parquet(
        staging.path
    )
    staging.publish_text(MANIFEST_FILE, json.dumps(paths_by_hash))
    _swap_files(table, staging)
    staging.discard()


def _swap_files(table: AppendTable, staging: Folder) -> None:
    """Move each rewritten file to its original path so streams do not reprocess it. Safe to retry."""
    for path_hash, path in json.loads(staging.read_text(MANIFEST_FILE)).items():
        rewritten_dir = staging / f"file={path_hash}"
        original_file = Folder(table.spark, path)
        pending_files = rewritten_dir.matches("*.parquet")
        is_swapped = rewritten_dir.exists() and not pending_files
        if not is_swapped and original_file.exists():
            table.remove(path)
        for file in pending_files:
            Folder(table.spark, file).move_to(original_file)
    (staging / MANIFEST_FILE).move_to(staging / "_done.json")
