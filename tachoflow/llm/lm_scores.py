"""Score texts by their code length under a context tree model, alongside a unigram baseline.

Both models grow with the corpus, so they are kept as Spark tables. Documents are partitioned into blocks of
bounded size. Each block emits its distinct words and n-grams with counts, which serve as both training data
and lookup keys. A join fetches the matching model entries, and each block is then scored in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, log10, zeroifnull

from tachoflow.llm.arrays import Words, slice_batches, segment_sums
from tachoflow.llm.blocks import group_by_block, with_block
from tachoflow.llm.context_tree import compute_code_lengths
from tachoflow.llm.corpus import text_bytes
from tachoflow.llm.scratch import scratch_space
from tachoflow.session import materialize

DEPTH = 4
SMOOTHING = 0.1
BLOCK_BYTES = 24 << 20
GRAMS_AT_ONCE = 1 << 20

# Sentinel bytes that never occur in UTF-8: start-of-text context padding and the end-of-text token.
START, END = 0xFE, 0xFF

COUNTS_SCHEMA = pa.schema(
    {"block": pa.int32(), "word": pa.binary(), "gram": pa.int64(), "count": pa.int64()}
)
SCORES_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, log_counts double, n_coded long, code_bits double"


def score_texts(
    docs: DataFrame,
    is_training: Column,
    depth: int = DEPTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where `is_training` is true, then score all rows.

    Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token. The context
    tree encodes each word's bytes plus a space, then one end byte. Null or empty text yields only the end
    token. Rows with null or duplicate ids are trained on and scored individually. With no training rows, every
    byte costs eight bits.

    Returns:
        `doc_id`; `held_out`; `n_tokens`; `n_known`, the in-vocabulary token count; `train_tokens`; `base_score`,
        the log10 probability under the unigram model with add-0.1 smoothing; `score`, the log10 probability
        under the context tree; and `bits_per_byte`.
    """
    spark = docs.sparkSession
    training = coalesce(is_training, lit(False))
    texts = docs.select(
        col("doc_id").cast("long"),
        training.alias("training"),
        text_bytes().alias("text"),
    )
    total_bytes = texts.agg(zeroifnull(F.sum(length("text") + 32))).first()[0]
    block_count = max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // block_bytes)
    )
    blocks = group_by_block(
        with_block(texts, block_count, "doc_id", "text"), block_count
    )

    def count_block(block: pa.Table) -> pa.Table:
        return _count_words_and_grams(block, depth)

    def score_block(block: pa.Table, model_entries: pa.Table) -> pa.Table:
        return _score_block(block, model_entries, depth)

    with scratch_space(spark, "lm-scores") as scratch:
        counts = scratch.store(
            blocks.applyInArrow(
                count_block, "block int, word binary, gram long, count long"
            )
        )
        words, ngrams = (
            counts.where(col(key).isNotNull()).select("block", key, "count")
            for key in ("word", "gram")
        )
        vocabulary = scratch.store(
            words.where("count > 0").groupBy("word").agg(F.sum("count").alias("count"))
        )
        code_lengths = compute_code_lengths(
            scratch.store(ngrams.groupBy("gram").agg(F.sum("count").alias("count"))),
            depth,
        )
        token_count, vocab_size = vocabulary.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()

        word_entries = words.drop("count").join(vocabulary, "word")
        ngram_entries = ngrams.drop("count").join(code_lengths, "gram")
        model_entries = group_by_block(
            word_entries.unionByName(ngram_entries, allowMissingColumns=True),
            block_count,
        )
        scores = materialize(
            blocks.cogroup(model_entries).applyInArrow(score_block, SCORES_SCHEMA)
        )

    log_total = log10(lit(token_count + SMOOTHING * (vocab_size + 1)))
    return scores.select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(token_count).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        (col("code_bits") * log10(lit(0.5))).alias("score"),
        (col("code_bits") / col("n_coded")).alias("bits_per_byte"),
    )


def _tokens(batch: pa.RecordBatch) -> Words:
    return Words.of(batch["text"], last_word=bytes([END]))


def _iter_grams(tokens: Words, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram of every encoded byte in bounded-size chunks, with the text boundaries in each chunk."""
    byte_offsets = tokens.starts[tokens.bounds]
    bounds = byte_offsets - np.arange(len(byte_offsets))
    coded_bytes = np.delete(tokens.data, byte_offsets[1:] - 1)
    stream = np.r_[
        np.insert(coded_bytes, np.repeat(bounds[:-1], depth), START),
        np.zeros(8, np.uint8),
    ]
    # Zero-copy sliding window that reads the eight bytes at each offset as a little-endian int64.
    windows = np.ndarray(len(stream) - 8 - depth, "<i8", stream, strides=(1,))
    for start in range(0, len(windows), GRAMS_AT_ONCE):
        ngrams = windows[start : start + GRAMS_AT_ONCE] & (1 << 8 * (depth + 1)) - 1
        ngrams = ngrams[stream[start + depth : start + depth + len(ngrams)] != START]
        yield ngrams, np.clip(bounds, 0, len(ngrams))
        bounds = bounds - len(ngrams)


def _count_words_and_grams(block: pa.Table, depth: int) -> pa.Table:
    """Return each distinct word and n-gram in a block with its count in the block's training texts."""
    totals: dict[str, pa.Table] = {}

    def accumulate_counts(key: str, partial_counts: list[pa.Table]) -> None:
        rows = pa.concat_tables(
            [totals[key], *partial_counts] if key in totals else partial_counts
        )
        summed = rows.group_by(key, use_threads=False).aggregate([("count", "sum")])
        totals[key] = summed.rename_columns({"count_sum": "count"})

    for is_training in (True, False):
        for batch in slice_batches(
            block.filter(pc.equal(block["training"], is_training)).to_batches()
        ):
            tokens = _tokens(batch)
            words, word_counts = tokens.column().value_counts().flatten()
            accumulate_counts(
                "word",
                [
                    pa.table(
                        {
                            "word": words.cast(pa.binary()),
                            "count": word_counts.to_numpy() * is_training,
                        }
                    )
                ],
            )
            ngram_counts = (
                np.unique(ngrams, return_counts=True)
                for ngrams, _ in _iter_grams(tokens, depth)
            )
            accumulate_counts(
                "gram",
                [
                    pa.table({"gram": ngrams, "count": counts * is_training})
                    for ngrams, counts in ngram_counts
                ],
            )

    combined = pa.concat_tables(totals.values(), promote_options="default")
    return (
        combined.append_column("block", pa.repeat(block["block"][0], combined.num_rows))
        .select(COUNTS_SCHEMA.names)
        .cast(COUNTS_SCHEMA)
    )


def _score_block(block: pa.Table, model_entries: pa.Table, depth: int) -> pa.Table:
    words = model_entries.select(["word", "count"]).drop_null()
    ngrams = model_entries.select(["gram", "code_bits"]).drop_null()
    vocabulary = words["word"].cast(pa.large_binary()).combine_chunks()
    log_counts = np.log10(np.r_[words["count"].to_numpy(), 0] + SMOOTHING)
    ngram_index = pd.Index(ngrams["gram"].to_numpy())
    ngram_bits = ngrams["code_bits"].to_numpy()

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = _tokens(batch)
        vocab_idx = pc.index_in(tokens.column(), vocabulary).fill_null(-1).to_numpy()
        code_bits = sum(
            segment_sums(ngram_bits[ngram_index.get_indexer(chunk)], bounds)
            for chunk, bounds in _iter_grams(tokens, depth)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "training": batch["training"],
                "n_tokens": np.diff(tokens.bounds),
                "n_known": segment_sums(vocab_idx >= 0, tokens.bounds).astype(np.int64),
                "log_counts": segment_sums(log_counts[vocab_idx], tokens.bounds),
                "n_coded": np.diff(tokens.starts[tokens.bounds]) - 1,
                "code_bits": code_bits,
            }
        )

    return pa.Table.from_batches(map(score_batch, slice_batches(block.to_batches())))
