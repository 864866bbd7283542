"""Exchange numeric arrays between blocks as messages: one row per destination `block`, each column packed as bytes.

Shuffle cost is dominated by row count rather than bytes, so packing helps when a task sends many values per block.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tachoflow.llm.arrays import to_binary_array, flatten_lists, is_run_start
from tachoflow.llm.blocks import TASK_FACTOR, group_by_block, get_shuffle_partitions

# Messages are large rows, so the default batch of 10,000 would not fit in a task's memory.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}

Messages = pa.Table | pa.RecordBatch


def message_schema(*names: str) -> str:
    """Return the DDL schema for messages with the given payload columns."""
    return ", ".join(["block int", *(f"{name} binary" for name in names)])


def pack_messages(block_ids: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack the columns into one message per block, sorted by block ID and preserving row order within each."""
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max(initial=0))), kind="stable"
    )
    offsets = np.r_[np.flatnonzero(is_run_start(block_ids[order])), len(order)]
    messages = {"block": pa.array(block_ids[order[offsets[:-1]]], pa.int32())}
    for name, values in columns.items():
        data = values.take(order, axis=0).ravel().view(np.uint8)
        messages[name] = to_binary_array(data, offsets * values[:1].nbytes).cast(
            pa.binary()
        )
    return pa.table(messages)


def unpack_column(messages: Messages, column: str, dtype: DTypeLike) -> np.ndarray:
    """Decode and concatenate a column's non-null payloads into a single array."""
    return np.frombuffer(
        b"".join(value.as_buffer() for value in messages[column] if value.is_valid),
        dtype,
    )


def get_block_id(messages: Messages) -> int:
    """Return the destination block ID shared by the messages."""
    return messages["block"][0].as_py()


def to_padded_matrix(
    lists: pa.ChunkedArray | pa.Array, width: int, fill_value: int = 0
) -> np.ndarray:
    """Convert a list column to a matrix, padding short rows with `fill_value`."""
    values, offsets = flatten_lists(lists)
    matrix = np.full((len(lists), width), fill_value, values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def build_shards(
    df: DataFrame, column: str, dtype: np.dtype, block_count: int, fill_value: int = 0
) -> DataFrame:
    """Pack a list column into shards, one message per block. `node` IDs must be unique and consecutive from 0.

    A node is stored in block `node % block_count`, at index `node // block_count`.
    """

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        return pack_messages(
            table["block"].to_numpy(),
            **{
                column: to_padded_matrix(
                    table[column], dtype.shape[0], fill_value
                ).astype(dtype.base)
            },
        )

    keyed_df = df.select(
        (col("node") % block_count).cast("int").alias("block"), "node", column
    )
    return group_by_block(keyed_df, block_count).applyInArrow(
        pack_shard, message_schema(column)
    )


def distinct_nodes(nodes: np.ndarray) -> np.ndarray:
    """Return the sorted, deduplicated node IDs, excluding negative padding values."""
    nodes = np.sort(nodes[nodes >= 0])
    return nodes[is_run_start(nodes)]


def build_lookup_requests(
    nodes: np.ndarray, requesting_block: int, block_count: int
) -> pa.Table:
    """Build messages of `node` and `asker` that request the given nodes from the shards that store them."""
    nodes = distinct_nodes(nodes)
    return pack_messages(
        nodes % block_count,
        node=nodes,
        asker=np.full(len(nodes), requesting_block, np.int32),
    )


def query_shards(
    shards: DataFrame,
    dtype: np.dtype,
    block_count: int,
    requests: DataFrame,
    handler: Callable[[np.ndarray, pa.RecordBatch], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `handler` to each request and its block's shard. A task holds one shard at a time and streams requests."""
    shard_column = shards.columns[-1]

    def handle_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for message in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            if message[shard_column][0].is_valid:
                shard = unpack_column(message, shard_column, dtype)
            else:
                yield from handler(shard, message).to_batches()

    partition_count = min(
        block_count, TASK_FACTOR * get_shuffle_partitions(shards.sparkSession)
    )
    combined_df = shards.unionByName(
        requests, allowMissingColumns=True
    ).repartitionById(partition_count, "block")
    return combined_df.sortWithinPartitions("block", isnull(shard_column)).mapInArrow(
        handle_requests, schema
    )
