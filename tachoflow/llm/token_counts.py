"""Exact token counts, with large documents split into overlapping chunks that are encoded in parallel.

Tokenization near a chunk's edges differs from that of the full text. Each chunk is therefore encoded with overlap
and token offsets, and counts only the tokens between `entry` (the first stable split point in its own byte range)
and `exit` (the first one after that range). Consecutive chunks align when the exit of one equals the entry of the
next. If they do not, only the chunks at that boundary are re-encoded, with a larger overlap.
"""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lead,
    least,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tachoflow.llm.arrays import slice_batches
from tachoflow.llm.corpus import text_bytes
from tachoflow.llm.encoders import SPLIT_CANDIDATE_PATTERN, Encoder, distribute_encoder
from tachoflow.session import materialize

CHUNK_BYTES = 16 << 10
OVERLAP_BYTES = 128
OVERLAP_GROWTH_FACTOR = 8

SPAN_TYPE = pa.struct(
    [("entry", pa.int64()), ("exit", pa.int64()), ("n_tokens", pa.int64())]
)


def count_tokens(
    docs: DataFrame,
    tokenizer: str | Path,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, matching the tokenizer's count for the full text.

    Null and empty texts have zero tokens. Rows with null or duplicate IDs are each counted normally.

    Args:
        tokenizer: path to a .json or .model file on the machine that runs the session.
        chunk_bytes: longer texts are split into chunks of this size.
        overlap_bytes: initial overlap on each side of a chunk.
    """
    if chunk_bytes < 4 or overlap_bytes < 4:
        raise ValueError(
            "a chunk and its overlap must each have room for one character of four bytes"
        )
    encoder = distribute_encoder(docs.sparkSession, tokenizer)
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    texts = texts.withColumn("n_bytes", length("text").cast("long"))
    is_large = col("n_bytes") > chunk_bytes

    def count_unchunked_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            _, bounds = encoder().encode(batch["text"])
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(bounds))
            )

    unchunked_counts = texts.where(~is_large).mapInArrow(
        count_unchunked_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    return unchunked_counts.unionByName(
        _count_chunked_tokens(
            texts.where(is_large), encoder, chunk_bytes, overlap_bytes
        )
    )


def _count_chunked_tokens(
    texts: DataFrame, encoder: Callable[[], Encoder], chunk_bytes: int, overlap: int
) -> DataFrame:
    texts = texts.select(
        struct("doc_id", "n_bytes", xxhash64("text").alias("hash")).alias("doc"), "text"
    )
    chunk_starts = sequence(lit(0), col("doc.n_bytes") - 1, lit(chunk_bytes))
    spans = materialize(
        _encode_chunks(
            texts.withColumn("starts", chunk_starts), encoder, chunk_bytes, overlap
        )
    )

    while not (misaligned := _find_misaligned_chunks(spans, chunk_bytes)).isEmpty():
        overlap *= OVERLAP_GROWTH_FACTOR
        retry_texts = texts.join(
            misaligned.groupBy("doc").agg(collect_set("start").alias("starts")), "doc"
        )
        retried_spans = _encode_chunks(retry_texts, encoder, chunk_bytes, overlap)
        spans = materialize(
            spans.join(misaligned, ["doc", "start"], "anti").unionByName(retried_spans)
        )

    totals = spans.groupBy("doc", "copies").agg(F.sum("n_tokens").alias("n_tokens"))
    with_duplicates = totals.withColumn("copy", explode(sequence(lit(1), "copies")))
    return with_duplicates.select("doc.doc_id", "doc.n_bytes", "n_tokens")


def _encode_chunks(
    texts: DataFrame, encoder: Callable[[], Encoder], chunk_bytes: int, overlap: int
) -> DataFrame:
    """Return the token span of the chunk at each offset in `starts`, with `copies` counting identical input rows."""

    def extract_chunk(start: Column) -> Column:
        origin = greatest(start - overlap, lit(0))
        end = least(start + chunk_bytes + overlap, "doc.n_bytes")
        chunk_text = substring(
            "text", (origin + 1).cast("int"), (end - origin).cast("int")
        )
        return struct(
            start.alias("start"), origin.alias("origin"), chunk_text.alias("text")
        )

    def compute_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunks = batch.to_pylist()
            # Drop partial UTF-8 characters at the chunk edges.
            decoded = [chunk["text"].decode(errors="ignore") for chunk in chunks]
            encoded = zip(
                chunks, decoded, encoder().offsets(pa.array(decoded)), strict=True
            )
            spans = [
                _compute_chunk_span(encoder(), chunk, text, offsets, chunk_bytes)
                for chunk, text, offsets in encoded
            ]
            yield batch.select(["doc", "start"]).append_column(
                "span", pa.array(spans, SPAN_TYPE)
            )

    chunks = texts.select(
        "doc", inline(transform("starts", extract_chunk))
    ).repartition("doc", "start")
    schema = f"{chunks.select('doc', 'start').schema.toDDL()}, span struct<entry: long, exit: long, n_tokens: long>"
    spans = chunks.mapInArrow(compute_spans, schema).select("doc", "start", "span.*")
    return spans.groupBy(*spans.columns).agg(count("*").alias("copies"))


def _compute_chunk_span(
    encoder: Encoder, chunk: dict, text: str, offsets: np.ndarray, chunk_bytes: int
) -> tuple[int | None, int | None, int]:
    """Return a chunk's entry and exit as byte offsets in its document, and the token count between them.

    The entry is null if the chunk's own byte range has no stable split point, in which case an earlier chunk must
    cover that range. The exit is null if the overlap has no stable split point.
    """
    data = np.frombuffer(chunk["text"], np.uint8)
    doc_size = chunk["doc"]["n_bytes"]
    char_to_byte = chunk["origin"] + np.flatnonzero(data & 0xC0 != 0x80)
    reaches_doc_end = chunk["origin"] + len(data) == doc_size
    min_pos = encoder.margin if chunk["origin"] else 1
    max_pos = len(text) - (0 if reaches_doc_end else encoder.margin)

    def find_stable_split(byte: int) -> tuple[int, int] | None:
        for match in SPLIT_CANDIDATE_PATTERN.finditer(
            text,
            max(min_pos, int(np.searchsorted(char_to_byte, byte))),
            max(max_pos, 0),
        ):
            pos = match.start()
            token_index = int(np.searchsorted(offsets[:, 0], pos))
            if (
                token_index == 0 or offsets[token_index - 1, 1] <= pos
            ) and encoder.is_stable(text[pos - 1], text[pos]):
                return int(char_to_byte[pos]), token_index
        return (doc_size, len(offsets)) if reaches_doc_end else None

    end = min(chunk["start"] + chunk_bytes, doc_size)
    entry_split = find_stable_split(chunk["start"]) if chunk["start"] else (0, 0)
    if entry_split is None or entry_split[0] >= end:
        return None, None, 0
    exit_split = find_stable_split(end)
    return (
        (entry_split[0], exit_split[0], exit_split[1] - entry_split[1])
        if exit_split
        else (entry_split[0], None, 0)
    )


def _find_misaligned_chunks(spans: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the chunks whose exit does not match the next entry.

    If that exit is not null, also return the chunk that contains it and the chunk with the next entry.
    """
    doc_window = Window.partitionBy("doc").orderBy("start")
    exit_pos = col("exit")
    boundaries = spans.where(col("entry").isNotNull()).withColumns(
        {
            "next_entry": lead("entry").over(doc_window),
            "next_start": lead("start").over(doc_window),
        }
    )
    misaligned = boundaries.where(
        ~exit_pos.eqNullSafe(coalesce("next_entry", "doc.n_bytes"))
    )
    retry_starts = array(
        "start",
        exit_pos - exit_pos % chunk_bytes,
        when(exit_pos.isNotNull(), col("next_start")),
    )
    return misaligned.select("doc", explode(array_compact(retry_starts)).alias("start"))
