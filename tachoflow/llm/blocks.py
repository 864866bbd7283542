"""Helpers for partitioning rows into blocks that each fit in a task's memory."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

# Block processing is compute-heavy for its data size, so allow up to this multiple of the shuffle partition count.
TASK_FACTOR = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_block(df: DataFrame, block_count: int, *keys: Column | str) -> DataFrame:
    """Add a `block` column by hashing the keys."""
    return df.withColumn("block", pmod(xxhash64(*keys), lit(block_count)).cast("int"))


def group_by_block(df: DataFrame, block_count: int) -> GroupedData:
    """Group by `block`, assigning blocks to partitions round-robin to avoid the skew of hashing only a few values.

    The columns are re-aliased so that DataFrames with shared lineage can be cogrouped.
    """
    num_partitions = min(
        block_count, TASK_FACTOR * get_shuffle_partitions(df.sparkSession)
    )
    return (
        df.toDF(*df.columns).repartitionById(num_partitions, "block").groupBy("block")
    )


def cogroup_blocks(
    left: DataFrame,
    right: DataFrame,
    block_count: int,
    join_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup both sides by block and apply `join_fn`. It may be a bound method, which Spark itself rejects."""
    cogrouped = group_by_block(left, block_count).cogroup(
        group_by_block(right, block_count)
    )
    return cogrouped.applyInArrow(
        lambda left_table, right_table: join_fn(left_table, right_table), schema
    )
