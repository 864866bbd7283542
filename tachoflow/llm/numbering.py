"""Assign consecutive global row numbers without moving all rows to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    from_json,
    get,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tachoflow.llm.blocks import get_shuffle_partitions

RANGES_PER_TASK = 4
SAMPLES_PER_PARTITION = 20


def add_row_numbers(
    df: DataFrame, key: Column, tiebreaker: Column
) -> tuple[DataFrame, int]:
    """Add a zero-based `number`, ordered by `key` and then by a hash of `tiebreaker`, and also return the row count.

    Keys must be non-null integers. They are range-partitioned by quantile, and a skewed key that spans several
    ranges is split further by the hash. The range bounds do not affect the numbering. The amount of data collected
    depends only on the number of shuffle partitions. The keys are read several times, so `df` must be deterministic.
    """
    bounds = sample_range_bounds(
        df, key, RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    tie_hash = shiftrightunsigned(xxhash64(tiebreaker), 1)
    range_id = _count_below(bounds, key)
    if len(set(bounds)) < len(bounds):
        ranges_spanned = _count_below(bounds, key, or_equal=True) - range_id
        range_id += shiftright(shiftright(tie_hash, 31) * ranges_spanned, 32).cast(
            "int"
        )
    bucketed_df = df.withColumn("_range", range_id)

    range_sizes = dict(bucketed_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (range_sizes.get(index, 0) for index in range(len(bounds) + 1)), initial=0
        )
    )
    local_rank = row_number().over(Window.partitionBy("_range").orderBy(key, tie_hash))
    return (
        bucketed_df.withColumn(
            "number", get(long_array(offsets), "_range") + local_rank - 1
        ).drop("_range"),
        offsets[-1],
    )


def sample_range_bounds(df: DataFrame, key: Column, range_count: int) -> list[int]:
    """Estimate sorted bounds for roughly equal key ranges from a bounded sample. Empty input gives no bounds."""
    fraction = min(SAMPLES_PER_PARTITION * range_count / max(df.count(), 1), 1.0)
    keys = np.sort(df.select(key).sample(fraction, seed=0).toArrow()[0])
    return (
        keys[np.arange(1, range_count) * len(keys) // range_count].tolist()
        if len(keys)
        else []
    )


def long_array(values: Sequence[int]) -> Column:
    """Build an `array<long>` from a single literal; `lit` would create one expression per value."""
    return from_json(lit(json.dumps(values)), "array<long>")


def _count_below(bounds: Sequence[int], key: Column, or_equal: bool = False) -> Column:
    """Count the sorted bounds that are below the key, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        bound = get(long_array(bounds), count + step - 1)
        return when(bound <= key if or_equal else bound < key, count + step).otherwise(
            count
        )

    return aggregate(
        lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]),
        lit(0),
        advance,
    )
