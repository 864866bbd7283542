"""Shuffle rows into shards deterministically, computing each row's position from its global row number.

A Feistel network permutes the integers below `height * width`, the smallest near-square grid that holds all rows
(Black and Rogaway, 2002). A value outside the range of row numbers is permuted again until it is back in range
(cycle walking). The positions are then assigned to shards round-robin.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    when,
    xxhash64,
)

from tachoflow.llm.corpus import nest_row, null_safe_id, unnest_row
from tachoflow.llm.numbering import add_row_numbers

SHARDS = 16
FEISTEL_ROUNDS = 6


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Add each row's `shard` and its `slot` within it, both consecutive from 0. Shard sizes differ by at most one.

    Rows are numbered by `doc_id`, nulls first, and then by a hash of their text. The result therefore depends on
    the rows and the seed, never on file layout, partitioning or retries. Identical texts and duplicate rows each
    get their own position. Existing `shard` or `slot` columns are overwritten.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, row_count = add_row_numbers(
        nest_row(docs, null_safe_id().alias("id")), col("id"), col("row.text")
    )
    shuffled_df = numbered_df.withColumn(
        "position", shuffled_position(col("number"), row_count, seed)
    )
    position = col("position")
    return unnest_row(
        shuffled_df,
        shard=(position % shards).cast("int"),
        slot=_quotient(position, shards),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new path, partitioned by shard.

    Several tasks may write to one shard; sorting its files by name gives slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def shuffled_position(row_number: Column, row_count: int, seed: int = 0) -> Column:
    """Map a row number to its position in a seeded permutation of `range(row_count)`."""
    height = math.isqrt(max(row_count - 1, 0)) + 1
    width = max(-(-row_count // height), 1)

    def cycle_walk(position: Column, _step: Column) -> Column:
        return when(position < row_count, position).otherwise(
            _feistel(position, height, width, seed)
        )

    # Cycle walking visits each out-of-range value at most once, and there are fewer than sqrt(row_count) of them.
    initial = _feistel(row_number.cast("long"), height, width, seed)
    max_steps = height * width - row_count
    return when(initial < row_count, initial).otherwise(
        aggregate(array_repeat(lit(0), max_steps), initial, cycle_walk)
    )


def _feistel(index: Column, height: int, width: int, seed: int) -> Column:
    """Apply the Feistel permutation. Each round shifts one coordinate by a hash of the other, so it is invertible."""
    row = _quotient(index, width)
    column = index % width
    for round_index in range(0, FEISTEL_ROUNDS, 2):
        row = (
            row + pmod(xxhash64(lit(f"{seed}/{round_index}"), column), lit(height))
        ) % height
        column = (
            column + pmod(xxhash64(lit(f"{seed}/{round_index + 1}"), row), lit(width))
        ) % width
    return row * width + column


def _quotient(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
