"""Pack documents into training sequences without splitting those that fit (Ding et al., 2024).

Chunks are hashed into partitions of bounded size, and each partition is packed by best-fit decreasing. A partition
whose sequence count reaches its lower bound is provably optimal and final. The others have an optimality gap: they
keep their full sequences, then reshuffle and repack the rest. Packing uses only chunk lengths, not the tokens.
"""

import logging
from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    xxhash64,
)

from tachoflow.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    segment_ids,
    slice_batches,
)
from tachoflow.llm.bins import best_fit_decreasing, bin_count_lower_bound
from tachoflow.llm.corpus import nest_row, text_bytes, unnest_row
from tachoflow.llm.encoders import TOKEN_ID_DTYPE, distribute_encoder
from tachoflow.llm.numbering import add_row_numbers
from tachoflow.session import materialize

CAPACITY = 4096
CHUNKS_PER_PARTITION = 50_000
EXCHANGE_ROUNDS = 3

# Tokenization needs more working memory per byte of text than other steps, so it uses smaller batches.
TEXT_BYTES_PER_BATCH = 2 << 20

PLACEMENT_SCHEMA = "key long, number long, length long, sequence_id long, offset long, is_full boolean, gap long"

log = logging.getLogger(__name__)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: str | Path, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each row's text, append `eos_id`, and split it into chunks of `capacity` tokens plus a remainder.

    A null or empty text yields one chunk with only the EOS token. Rows with a null or duplicate ID are all chunked.

    Returns:
        `doc_id`; `piece`, the zero-based chunk index; `start`, the chunk's token offset in the document; `length`;
        and `ids`, the token IDs as little-endian unsigned 32-bit integers.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, TEXT_BYTES_PER_BATCH):
            token_ids, token_offsets = get_encoder().encode(batch["text"])
            token_ids = np.insert(token_ids, token_offsets[1:], eos_id)
            doc_lengths = np.diff(token_offsets) + 1
            chunk_offsets = sizes_to_offsets(-(-doc_lengths // capacity))
            doc_indices = segment_ids(chunk_offsets)
            chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
            lengths = np.minimum(
                doc_lengths[doc_indices] - chunk_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(
                        token_ids, sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
                    ).cast(pa.binary()),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    chunks_per_partition: int = CHUNKS_PER_PARTITION,
    exchange_rounds: int = EXCHANGE_ROUNDS,
) -> DataFrame:
    """Add each chunk's `sequence_id`, its `offset` in that sequence (contiguous from 0), and its partition's `gap`.

    The gap is the number of sequences by which the partition that last packed the chunk exceeds its lower bound;
    0 proves that the partition is packed optimally. The result depends only on the chunks' `doc_id`, `piece` and
    `length`, which must be between 1 and `capacity`. Duplicate rows are placed separately.

    Args:
        chunks_per_partition: the approximate number of chunks that one task packs at a time.
        exchange_rounds: the maximum number of reshuffles among partitions with a gap. Stops early if a round
            does not reduce the sequence count.
    """
    keyed_df = materialize(nest_row(chunks, monotonically_increasing_id().alias("key")))
    chunk_hash = xxhash64("row.doc_id", "row.piece", "row.length").alias("name")
    lengths_df = materialize(
        keyed_df.select(
            "key", chunk_hash, col("row.length").cast("long").alias("length")
        )
    )
    numbered_df, pending_count = add_row_numbers(lengths_df, col("name"), col("key"))

    # Start with one sequence per chunk.
    pending_df = numbered_df.select(
        "key",
        "number",
        "length",
        col("number").alias("sequence_id"),
        lit(0).alias("offset"),
    )
    is_open = (col("gap") > 0) & ~col("is_full")
    is_first_chunk = col("offset") == 0
    finalized_dfs = []
    previous_sequence_count = pending_count
    for round_index in range(exchange_rounds + 1):
        partition_count = max(-(-pending_count // chunks_per_partition), 1)
        packed_df = materialize(
            _repack(
                pending_df,
                pmod(xxhash64("sequence_id", lit(round_index)), lit(partition_count)),
                capacity,
            )
        )
        counts_df = packed_df.agg(
            count_if(is_first_chunk),
            count_if(is_first_chunk & is_open),
            count_if(is_open),
        )
        sequence_count, open_sequence_count, pending_count = counts_df.first()
        log.info(
            "packed %d sequences into %d; %d are not certified",
            previous_sequence_count,
            sequence_count,
            open_sequence_count,
        )
        finalized_dfs.append(packed_df.where(~is_open))
        pending_df = packed_df.where(is_open)
        if (
            partition_count == 1
            or not open_sequence_count
            or sequence_count == previous_sequence_count
        ):
            break
        previous_sequence_count = open_sequence_count

    placements = reduce(DataFrame.unionByName, finalized_dfs, pending_df).select(
        "key", "sequence_id", "offset", "gap"
    )
    return unnest_row(
        keyed_df.join(placements, "key"),
        **{name: col(name) for name in placements.columns[1:]},
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token `ids` and its ordered `pieces`, which mark attention boundaries."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed_df.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def _repack(chunks: DataFrame, partition_key: Column, capacity: int) -> DataFrame:
    """Repack each partition, keeping its existing packing unless the new one uses fewer sequences."""

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        lengths = table["length"].to_numpy()
        sequence_ids = table["sequence_id"].to_numpy()
        if not 1 <= lengths.min() <= lengths.max() <= capacity:
            raise ValueError(f"the length of a piece must be from 1 to {capacity}")
        offsets = table["offset"].to_numpy().astype(np.int64)
        first_chunk_indices, new_offsets = best_fit_decreasing(lengths, capacity)
        if np.sum(new_offsets == 0) < np.sum(offsets == 0):
            sequence_ids = table["number"].to_numpy()[first_chunk_indices]
            offsets = new_offsets
        unique_ids, sequence_indices = np.unique(sequence_ids, return_inverse=True)
        return pa.table(
            {
                "key": table["key"],
                "number": table["number"],
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": offsets,
                "is_full": (np.bincount(sequence_indices, lengths) == capacity)[
                    sequence_indices
                ],
                "gap": np.full(
                    len(lengths),
                    len(unique_ids) - bin_count_lower_bound(lengths, capacity),
                ),
            }
        )

    return (
        chunks.withColumn("partition", partition_key)
        .groupBy("partition")
        .applyInArrow(pack_partition, PLACEMENT_SCHEMA)
    )
