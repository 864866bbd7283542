"""Detect benchmark items in training documents, even when some of their words have been substituted.

A document overlaps an item if, once aligned, they match on 12 of 15 consecutive words. A spaced seed hashes
the words selected by a fixed mask and ignores the rest (Ma, Tromp and Li, 2002). For any three substitutions
in 15 words, at least one mask avoids them all, so joining both sides on their seeds finds every overlap.
Each hit is then verified word by word.

The corpus produces five seeds per word, far too many to shuffle. Tasks emit only the seeds that pass a Bloom
filter of the benchmark's seeds, along with the surrounding words. The filter is bounded in size and has no
false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bit_or,
    col,
    count_distinct,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)

from tachoflow.llm.arrays import (
    SPACE,
    Words,
    sizes_to_offsets,
    to_list_array,
    is_run_start,
    segment_ids,
    slice_batches,
)
from tachoflow.llm.corpus import text_bytes, exclude_documents
from tachoflow.llm.scratch import scratch_space
from tachoflow.operators.ingest import with_column_computed_once
from tachoflow.operators.skew import skew_aware_join
from tachoflow.session import materialize

WINDOW_WORDS = 15
MIN_MATCHES = 12
SEED_MASKS = ("11110111", "1100111101", "11101000111", "110100011011", "1101001001011")
MIN_ITEM_WORDS = min(map(len, SEED_MASKS))

# Seeds that start in the same span of this many document words are emitted as one passage.
PASSAGE_WORDS = 64

FILTER_BITS_PER_SEED = 128
MAX_FILTER_BITS = 1 << 28
FILTER_PROBES = 4

# Fibonacci hashing: multiplying by an odd number near 2**64 / golden ratio mixes a value into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
)

SEEDED_WORDS_SCHEMA = "words array<long>, seeds array<struct<seed: long, place: long>>"


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per overlapping (`doc_id`, `item_id`) pair. Clean documents produce no rows.

    Words are case-insensitive runs of letters and digits. Items of 8 to 11 words must match in full, and shorter
    or null items never match. Rows that share an id, including a null id, are reported together.

    Returns:
        The ids, plus `first_word` and `last_word` (zero-based start and end of the overlaps in the document),
        `matched_words` (number of item words matched) and `item_share` (fraction of item words matched).
    """
    spark = docs.sparkSession
    with scratch_space(spark, "decontamination") as scratch:
        items = scratch.store(
            _seed_items(benchmark).withColumn("item", monotonically_increasing_id())
        )
        item_seeds = items.select("item", inline("seeds")).withColumnRenamed(
            "place", "item_place"
        )
        bitmap = spark.sparkContext.broadcast(SeedFilter.of(item_seeds).bitmap)
        passages = scratch.store(
            _seed_passages(docs, bitmap).withColumn(
                "passage", monotonically_increasing_id()
            )
        )

        hits = skew_aware_join(
            passages.select("passage", inline("seeds")), item_seeds, ["seed"], "inner"
        )
        alignments = hits.select(
            "passage", "item", (col("item_place") - col("place")).alias("shift")
        ).distinct()
        item_words = items.select("item", "item_id", col("words").alias("item_words"))
        aligned_passages = scratch.store(alignments).join(
            passages.drop("seeds"), "passage"
        )
        return materialize(
            _verify_alignments(
                skew_aware_join(aligned_passages, item_words, ["item"], "inner")
            )
        )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that overlap any benchmark item. Rows that share an id are kept or dropped together."""
    return exclude_documents(docs, find_overlaps(docs, benchmark))


@dataclass(frozen=True)
class SeedFilter:
    """Bloom filter over seeds. Each probe uses the seed's high bits, then rehashes it for the next probe."""

    bitmap: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame) -> "SeedFilter":
        """Build the filter in Spark and collect its bitmap (at most 32 MiB) to the driver."""
        num_bits = min(
            1 << (FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(),
            MAX_FILTER_BITS,
        )

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = batch["seed"].to_numpy().view(np.uint64)
                for _ in range(FILTER_PROBES):
                    bit_idx = _top_bits(hashes, num_bits)
                    hashes = hashes * HASH_MULTIPLIER
                    yield pa.record_batch(
                        {"cell": bit_idx >> 6, "bits": 1 << (bit_idx & 63)}
                    )

        cells = (
            seeds.select("seed")
            .mapInArrow(set_bits, "cell long, bits long")
            .groupBy("cell")
            .agg(bit_or("bits"))
        )
        cell_idx, values = (column.to_numpy() for column in cells.toArrow().columns)
        bitmap = np.zeros(num_bits // 64, "<i8")
        bitmap[cell_idx] = values
        return cls(bitmap.view(np.uint8))

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that pass the filter, including rare false positives."""
        indices = np.arange(len(seeds))
        for _ in range(FILTER_PROBES):
            bit_idx = _top_bits(seeds, 8 * len(self.bitmap))
            passed = np.flatnonzero(
                self.bitmap[bit_idx >> 3] >> (bit_idx.astype(np.uint8) & 7) & 1
            )
            indices = indices[passed]
            seeds = seeds[passed] * HASH_MULTIPLIER
        return indices


def _top_bits(values: np.ndarray, size: int) -> np.ndarray:
    return (values >> np.uint64(65 - size.bit_length())).view(np.int64)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and each text's bounds within it."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.large_string())), NON_ASCII_SEPARATOR_PATTERN, " "
    )
    words = Words.of(normalized, PUNCTUATION_TO_SPACE)
    encoded = words.column().dictionary_encode()
    hashes = pd.util.hash_array(np.asarray(encoded.dictionary), categorize=False)
    return hashes[encoded.indices.to_numpy()], words.bounds


def _compute_seeds(
    hashes: np.ndarray, bounds: np.ndarray, seed_filter: SeedFilter | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeds and start positions of every mask that fits within a single text, sorted by position."""
    all_seeds, all_positions = [], []
    for mask_idx, mask in enumerate(SEED_MASKS):
        seeds = np.full(max(len(hashes) - len(mask) + 1, 0), mask_idx, np.uint64)
        for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
            seeds ^= hashes[offset : offset + len(seeds)]
            seeds *= HASH_MULTIPLIER
        positions = seed_filter.passing(seeds) if seed_filter else np.arange(len(seeds))
        positions = positions[
            positions + len(mask) <= bounds[np.searchsorted(bounds, positions, "right")]
        ]
        all_seeds.append(seeds[positions].view(np.int64))
        all_positions.append(positions)
    seeds = np.concatenate(all_seeds)
    positions = np.concatenate(all_positions)
    order = np.argsort(positions, kind="stable")
    return seeds[order], positions[order]


def _seed_lists(
    seeds: np.ndarray, positions: np.ndarray, bounds: np.ndarray, starts: np.ndarray
) -> pa.Array:
    """Group seeds into one list per segment, with positions relative to the segment start."""
    return to_list_array(
        pa.StructArray.from_arrays(
            [seeds, positions - starts[segment_ids(bounds)]], ["seed", "place"]
        ),
        bounds,
    )


def _seed_items(benchmark: DataFrame) -> DataFrame:
    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 20):
            hashes, bounds = _hash_words(batch["text"])
            seeds, positions = _compute_seeds(hashes, bounds)
            seed_lists = _seed_lists(
                seeds, positions, np.searchsorted(positions, bounds), bounds
            )
            words = to_list_array(hashes.view(np.int64), bounds)
            yield pa.record_batch(
                {"item_id": batch["item_id"], "words": words, "seeds": seed_lists}
            )

    items = benchmark.select(
        col("item_id").cast("long"), text_bytes().alias("text")
    ).distinct()
    return items.mapInArrow(extract_seeds, f"item_id long, {SEEDED_WORDS_SCHEMA}")


def _seed_passages(docs: DataFrame, bitmap: Broadcast) -> DataFrame:
    """Group seeds that pass the Bloom filter into bounded-length passages covering every window around them."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, bounds = _hash_words(batch["text"])
            seeds, positions = _compute_seeds(hashes, bounds, SeedFilter(bitmap.value))
            doc_idx = np.searchsorted(bounds, positions, "right") - 1
            first_seed_idx = np.flatnonzero(
                is_run_start(positions - (positions - bounds[doc_idx]) % PASSAGE_WORDS)
            )
            seed_bounds = np.r_[first_seed_idx, len(positions)]
            doc_idx = doc_idx[first_seed_idx]
            starts = np.maximum(
                positions[first_seed_idx] - WINDOW_WORDS, bounds[doc_idx]
            )
            ends = np.minimum(
                positions[seed_bounds[1:] - 1] + WINDOW_WORDS, bounds[doc_idx + 1]
            )
            word_bounds = sizes_to_offsets(ends - starts)
            words = hashes[
                np.arange(word_bounds[-1])
                + (starts - word_bounds[:-1])[segment_ids(word_bounds)]
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "origin": starts - bounds[doc_idx],
                    "words": to_list_array(words.view(np.int64), word_bounds),
                    "seeds": _seed_lists(seeds, positions, seed_bounds, starts),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(
        extract_passages, f"doc_id long, origin long, {SEEDED_WORDS_SCHEMA}"
    )


def _verify_alignments(alignments: DataFrame) -> DataFrame:
    """Compare each passage with its item at the given shift, and aggregate the windows with enough matching words."""
    item_size = F.size("item_words")
    shift = col("shift").cast("int")
    required_matches = least(item_size, lit(MIN_MATCHES))
    match_positions = transform(
        "words", lambda word, pos: when(word == get("item_words", pos + shift), pos)
    )
    compared = with_column_computed_once(
        alignments, "agreeing", array_compact(match_positions)
    )

    def get_match_window(start_pos: Column, match_idx: Column) -> Column:
        has_enough_matches = (
            get("agreeing", match_idx + required_matches - 1) - start_pos < WINDOW_WORDS
        )
        return when(
            has_enough_matches, F.slice("agreeing", match_idx + 1, required_matches)
        )

    windows = array_compact(transform("agreeing", get_match_window))
    matches = compared.withColumn("place", explode(array_distinct(flatten(windows))))
    overlaps = matches.groupBy("doc_id", "item_id").agg(
        F.min(col("origin") + col("place")).alias("first_word"),
        F.max(col("origin") + col("place")).alias("last_word"),
        count_distinct(col("place") + shift).alias("matched_words"),
        F.max(item_size).alias("item_size"),
    )
    return overlaps.withColumn(
        "item_share", col("matched_words") / col("item_size")
    ).drop("item_size")
