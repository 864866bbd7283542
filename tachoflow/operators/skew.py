"""Hot key detection and salting for skewed data.

Counting rows per key would shuffle nearly every row of a large fleet, since each file holds only a few rows
per vehicle. Rows are therefore counted per hash bucket of the key. The bucket count depends only on the number
of shuffle partitions, which bounds both the shuffle size and the result collected to the driver.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StringType, StructType

# A key with at most this many rows is never treated as hot.
HOT_KEY_ROWS_SETTING = "spark.tachoflow.crowdRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Lookup tables with an estimated size of at most this many bytes are broadcast.
BROADCAST_BYTES_SETTING = "spark.tachoflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# A bucket is hot if it holds over a quarter of an average task's rows, or four times its expected share.
BUCKETS_PER_TASK = 16
HOT_KEYS_PER_TASK = 4

BYTES_PER_VALUE = 16


@dataclass(frozen=True)
class Crowds:
    """Skew statistics: the hash buckets of a key that hold too many rows for one task.

    Attributes:
        bucket: expression for the hash bucket of a row's key.
        limit: row count above which a bucket is hot.
        sizes: row count of each hot bucket.
    """

    bucket: Column
    limit: int
    sizes: Mapping[int, int]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], limit: int | None = None
    ) -> "Crowds":
        """Detect hot buckets in one scan of the key columns. By default, `limit` is derived from the row count."""
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bucket = pmod(xxhash64(*keys), lit(BUCKETS_PER_TASK * partitions))
        sizes = dict(df.groupBy(bucket).count().collect())
        limit = limit or max(
            get_skew_threshold(df.sparkSession),
            sum(sizes.values()) // (HOT_KEYS_PER_TASK * partitions),
        )
        return cls(
            bucket,
            limit,
            {bucket_id: size for bucket_id, size in sizes.items() if size > limit},
        )

    def has_row(self) -> Column:
        """Return a predicate matching rows with a hot key, plus the few other keys that hash to a hot bucket."""
        return self.bucket.isin(*self.sizes)

    def lane_count(self) -> Column:
        """Return the number of salt values needed to bring the row's key within the limit; 1 for most keys."""
        salt_counts = {
            bucket_id: 1 << (size // self.limit).bit_length()
            for bucket_id, size in self.sizes.items()
        }
        return coalesce(translate(self.bucket, salt_counts), lit(1))

    def lane(self) -> Column:
        """Return the row's zero-based salt, derived from its input partition so it is stable across task retries."""
        return pmod(spark_partition_id(), self.lane_count()) if self.sizes else lit(0)


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the number of rows per key that is always safe to process in one task."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def translate(key: Column, mapping: Mapping[object, int]) -> Column:
    """Look up `key` in `mapping`, returning null if absent. Suited to many keys with few distinct values."""
    keys_by_value = defaultdict(list)
    for map_key, value in mapping.items():
        keys_by_value[value].append(map_key)
    return coalesce(
        *[when(key.isin(map_keys), value) for value, map_keys in keys_by_value.items()],
        lit(None),
    )


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left or inner join an arbitrarily skewed DataFrame to a lookup table with few rows per key.

    A small lookup table is broadcast. Otherwise hot keys are salted and their lookup rows are replicated
    for each salt value. Both sides may be read twice, so they should be materialized or cached.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    skew = Crowds.find(df, keys)
    replicated = lookup_df.withColumn(
        "_lane", explode(sequence(lit(0), skew.lane_count() - 1))
    )
    return (
        df.withColumn("_lane", skew.lane())
        .join(replicated.hint("merge"), [*keys, "_lane"], how)
        .drop("_lane")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough. The input should be materialized or cached."""
    return broadcast(df) if is_broadcastable(df) else df


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast threshold. Triggers a scan."""
    return df.agg(zeroifnull(F.sum(estimate_row_bytes(df)))).first()[
        0
    ] <= get_broadcast_threshold(df.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in memory. Strings and arrays are measured; other types must be fixed-width."""
    size = lit(BYTES_PER_VALUE * len(df.columns))
    for field in df.schema:
        if isinstance(data_type := field.dataType, StringType):
            size += zeroifnull(octet_length(field.name))
        elif isinstance(data_type, ArrayType):
            values_per_element = (
                len(data_type.elementType)
                if isinstance(data_type.elementType, StructType)
                else 1
            )
            size += (
                zeroifnull(array_size(field.name))
                * values_per_element
                * BYTES_PER_VALUE
            )
    return size
