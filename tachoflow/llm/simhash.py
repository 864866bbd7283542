"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints with a small Hamming distance."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_digest

from tachoflow.llm.arrays import Words, slice_batches
from tachoflow.llm.components import find_connected_components
from tachoflow.llm.corpus import split_documents, text_bytes, exclude_documents
from tachoflow.llm.hamming import BITS, link_fingerprints
from tachoflow.llm.scratch import scratch_space
from tachoflow.operators.skew import skew_aware_join
from tachoflow.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 15


def fingerprint_texts(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return `doc_id` and a 64-bit SimHash `fingerprint` for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is `shingle_words` consecutive words joined
    by spaces; a shorter text forms a single shingle. A fingerprint bit is set if it is set in the XXH64 hash of more
    than half the shingles (counting duplicates), so ties give 0. A text with no words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            data, offsets = words.data.tobytes(), words.starts
            fingerprints = [
                _simhash(data, offsets[start : end + 1], shingle_words)
                for start, end in pairwise(words.bounds)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(fingerprint_batches, "doc_id long, fingerprint long")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum ID in its connected component.

    Documents are connected if their fingerprints differ in at most `max_distance` bits; texts with no words get no
    special treatment. Fingerprints are deduplicated before the search, but duplicate rows are preserved in the
    output. `component_id` is null only if every ID in the component is null.
    """
    with scratch_space(docs.sparkSession, "simhash") as scratch:
        hashed = scratch.store(fingerprint_texts(docs, shingle_words))
        by_fingerprint = hashed.groupBy("fingerprint")
        distinct = scratch.store(
            by_fingerprint.agg(
                F.min("doc_id").alias("least_id"), count("*").alias("copies")
            )
        )
        roots = find_connected_components(
            link_fingerprints(distinct.select("fingerprint"), max_distance, scratch),
            scratch,
        )

        labeled = distinct.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        labeled = scratch.store(
            labeled.withColumn("root", coalesce("root", "fingerprint"))
        )
        components = labeled.groupBy("root").agg(
            F.min("least_id").alias("component_id"), F.sum("copies").alias("size")
        )
        members = skew_aware_join(
            labeled,
            scratch.store(components.where("size > 1").drop("size")),
            ["root"],
            "inner",
        )
        lookup = scratch.store(members.select("fingerprint", "component_id"))
        component_id = coalesce("component_id", "doc_id").alias("component_id")
        return materialize(
            skew_aware_join(hashed, lookup, ["fingerprint"]).select(
                "doc_id", "fingerprint", component_id
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates.

    Rows that share an ID are kept or dropped together, then deduplicated on ID and text. Only the texts of
    these duplicate IDs are shuffled for comparison.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    canonical_docs = exclude_documents(docs, groups.where(~is_canonical))
    duplicate_ids = materialize(
        groups.where(is_canonical)
        .groupBy("doc_id", "fingerprint")
        .count()
        .where("count > 1")
    )
    if not duplicate_ids.count():
        return canonical_docs
    duplicate_docs, unique_docs = split_documents(canonical_docs, duplicate_ids)
    return unique_docs.unionByName(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def _simhash(data: bytes, word_offsets: np.ndarray, shingle_words: int) -> int:
    """Compute the SimHash of the words delimited by `word_offsets`. Each word must end with a space."""
    width = min(shingle_words, len(word_offsets) - 1)
    shingle_count = len(word_offsets) - width if width else 0
    bit_counts = np.zeros(BITS, np.int64)
    for batch_start in range(0, shingle_count, SHINGLES_PER_BATCH):
        batch_offsets = word_offsets[
            batch_start : batch_start + SHINGLES_PER_BATCH + width
        ]
        spans = zip(
            batch_offsets[:-width].tolist(),
            (batch_offsets[width:] - 1).tolist(),
            strict=True,
        )
        hashes = b"".join(
            [xxh64_digest(data[start:end], HASH_SEED) for start, end in spans]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )
