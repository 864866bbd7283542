"""Tests for bin packing against exhaustive search, and round-trip tests of packed sequences against the tokenizer."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tachoflow.llm.bins import best_fit_decreasing, bin_count_lower_bound
from tachoflow.llm.encoders import resolve_tokenizer_path
from tachoflow.llm.jobs import PACKING_TOKENIZER, packing_manifest
from tachoflow.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tests.compare import assert_rows_equal
from tests.llm.samples import EDGE_CASE_DOCS, documents


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted([*loads[:i], load + first, *loads[i + 1 :]]))
        for i, load in enumerate([*loads, 0])
    }
    return min(
        optimal_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def expected_pieces(docs, capacity):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, chunk_index, token_ids[start : start + capacity].tobytes()


def assert_gapless(packed_pdf, capacity):
    for _, sequence in packed_pdf.sort_values("offset").groupby("sequence_id"):
        end_offsets = sequence.length.cumsum()
        assert (
            sequence.offset == end_offsets - sequence.length
        ).all() and end_offsets.max() <= capacity


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    capacity=st.sampled_from([12, 13]),
    lengths=st.lists(st.integers(1, 12), min_size=1, max_size=8),
)
def test_lower_bound_never_exceeds_optimal_bin_count(capacity, lengths):
    bin_ids, _ = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bin_ids, lengths).max() <= capacity
    lower_bound = bin_count_lower_bound(np.array(lengths), capacity)
    assert (
        -(-sum(lengths) // capacity)
        <= lower_bound
        <= optimal_bin_count(lengths, capacity)
        <= len(set(bin_ids))
    )


def test_lower_bound_is_tighter_than_volume_bound_and_best_fit_picks_fullest_bin():
    assert (
        bin_count_lower_bound(np.full(10, 34), 100) == 5
        and bin_count_lower_bound(np.array([70] * 4 + [35] * 4), 100) == 6
    )
    bin_ids, offsets = best_fit_decreasing(np.array([1, 7, 5, 4]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [9, 0, 0, 5])


def test_exchanging_chunks_improves_partitions_with_optimality_gap(spark):
    rng = random.Random(3)
    rows = [(doc_id, 0, rng.randint(150, 800)) for doc_id in range(1200)]
    chunks_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    baseline_pdf, exchanged_pdf = (
        pack_chunks(chunks_df, 1000, 40, exchanges).toPandas() for exchanges in (0, 3)
    )
    assert_gapless(exchanged_pdf, 1000)
    assert (
        sorted(exchanged_pdf.doc_id) == list(range(1200))
        and exchanged_pdf.gap.min() >= 0
    )
    assert exchanged_pdf.sequence_id.nunique() < baseline_pdf.sequence_id.nunique()
    optimal_pdf = baseline_pdf[baseline_pdf.gap == 0]
    assert len(optimal_pdf.merge(exchanged_pdf)) == len(optimal_pdf) > 0


def test_sequences_round_trip_tokens_of_edge_case_documents(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, EDGE_CASE_DOCS),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        1,
        capacity=128,
    )
    actual = Counter(
        (
            chunk.doc_id,
            chunk.piece,
            bytes(sequence.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]),
        )
        for sequence in assemble_sequences(
            pack_chunks(chunks_df, capacity=128)
        ).collect()
        for chunk in sequence.pieces
    )
    assert actual == Counter(expected_pieces(EDGE_CASE_DOCS, 128))


def test_handles_empty_input_and_rejects_oversized_chunk(spark):
    assert pack_chunks(
        tokenize_and_chunk(
            documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 1
        )
    ).isEmpty()
    with pytest.raises(Exception, match="must be from 1 to 8"):
        pack_chunks(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"),
            capacity=8,
        )


def test_job_packs_sample_documents_near_optimally(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    chunks = expected_pieces(zip(docs["doc_id"], docs["text"], strict=True), 4096)
    manifest = packing_manifest(spark, str(data_root / "sf0.001")).toArrow()
    assert_rows_equal(
        manifest.select(["doc_id", "piece", "start", "length", "ids_crc32"]),
        [
            (doc_id, chunk_index, chunk_index * 4096, len(ids) // 4, zlib.crc32(ids))
            for doc_id, chunk_index, ids in chunks
        ],
    )
    packed_pdf = manifest.to_pandas()
    assert_gapless(packed_pdf, 4096)
    assert packed_pdf.sequence_id.nunique() <= -(-packed_pdf.length.sum() // 4096) + 1
