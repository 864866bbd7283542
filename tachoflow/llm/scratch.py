"""Intermediate tables that survive executor loss and are deleted when their operator finishes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tachoflow.folder import Folder, OwnFolder
from tachoflow.session import scoped_settings, get_shared_dir

# Every step writes its result to a table, so its shuffle files can be deleted without waiting for garbage collection.
EAGER_CLEANUP_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class ScratchDir:
    """A new folder below `spark.checkpoint.dir`. Unlike a checkpoint, its tables are compact and prune columns."""

    def __init__(self, folder: OwnFolder):
        self.folder = folder

    def store(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame to Parquet and read it back, computing it once and truncating its lineage."""
        path = self.folder.fresh("table-").path
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession, name: str) -> Iterator[ScratchDir]:
    """Yield a scratch directory that is deleted on exit. Results that read from it must be materialized before then."""
    folder = Folder(spark, get_shared_dir(spark)).fresh(f"{name}-")
    try:
        with scoped_settings(spark, EAGER_CLEANUP_CONF):
            yield ScratchDir(folder)
    finally:
        folder.discard()
