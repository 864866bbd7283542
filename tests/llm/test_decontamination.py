"""Tests for spaced-seed matching against a brute-force check of every alignment, using synthetic benchmark items."""

import random
import re
from itertools import combinations

from tachoflow.llm import decontamination
from tachoflow.llm.decontamination import (
    SEED_MASKS,
    MIN_MATCHES,
    WINDOW_WORDS,
    drop_contaminated,
    find_overlaps,
)
from tachoflow.llm.jobs import benchmark_overlaps
from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text

BENCHMARK_ITEMS = [
    (n, generate_text(500 + n, size))
    for n, size in enumerate([7, 8, 11, 12, 14, 15, 40, 200])
]


def expected_overlap(doc_text: str, item_text: str):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", text.lower()) for text in (doc_text, item_text)
    )
    matches = set()
    for shift in (
        range(-len(item_words), len(doc_words)) if len(item_words) >= 8 else []
    ):
        match_positions = [
            i
            for i, word in enumerate(item_words)
            if 0 <= i + shift < len(doc_words) and doc_words[i + shift] == word
        ]
        for start in match_positions:
            window = [i for i in match_positions if start <= i < start + WINDOW_WORDS]
            if len(window) >= min(MIN_MATCHES, len(item_words)):
                matches.update((i, i + shift) for i in window)
    if not matches:
        return None
    item_positions, doc_positions = map(set, zip(*matches, strict=True))
    return (
        min(doc_positions),
        max(doc_positions),
        len(item_positions),
        len(item_positions) / len(item_words),
    )


def test_seed_masks_tolerate_any_three_substitutions():
    mask_placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(WINDOW_WORDS - len(mask) + 1)
    ]
    for substitutions in combinations(range(WINDOW_WORDS), WINDOW_WORDS - MIN_MATCHES):
        assert any(positions.isdisjoint(substitutions) for positions in mask_placements)


def test_overlaps_match_brute_force_even_with_saturated_filter(
    spark, finely_cut, monkeypatch
):
    rng, docs = random.Random(8), []
    for doc_id in range(150):
        substitution_rate, words = (
            rng.choice([0, 0.1, 0.2, 0.35]),
            rng.choice(BENCHMARK_ITEMS)[1].split()[rng.randrange(3) :],
        )
        passage = rng.choice([" ", ", ", " — "]).join(
            "other" if rng.random() < substitution_rate else word for word in words
        )
        docs.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.choice([0, 60]))} “{passage.upper()}” {generate_text(-1, doc_id % 2)}",
            )
        )
    expected = [
        (n, m, *overlap)
        for n, text in docs
        for m, item in BENCHMARK_ITEMS
        if (overlap := expected_overlap(text, item))
    ]
    assert 30 < len(expected) < 120
    for filter_bits in (decontamination.MAX_FILTER_BITS, 64):
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
        assert_rows_equal(
            find_overlaps(
                documents(spark, docs), documents(spark, BENCHMARK_ITEMS, "item_id")
            ),
            expected,
        )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item_words = generate_text(40, 14).split()
    docs = [
        *EDGE_CASE_DOCS,
        (40, " ".join(item_words[:7])),
        (41, " ".join(item_words[7:])),
    ]
    items = [
        (1, None),
        (2, ""),
        (None, generate_text(2, 30)),
        (3, generate_text(3, 20)),
        (3, generate_text(3, 20)),
        (4, generate_text(309, 100)),
    ]
    benchmark_df = documents(spark, [*items, (5, generate_text(40, 14))], "item_id")
    clean_docs = [doc for doc in docs if doc[0] not in (9, None, 2**63 - 1)]
    assert_rows_equal(
        drop_contaminated(documents(spark, docs).coalesce(1), benchmark_df),
        documents(spark, clean_docs),
    )


def test_empty_corpus_or_benchmark_produces_no_overlaps(spark):
    assert find_overlaps(
        documents(spark, []), documents(spark, BENCHMARK_ITEMS, "item_id")
    ).isEmpty()
    assert find_overlaps(
        documents(spark, EDGE_CASE_DOCS), documents(spark, [], "item_id")
    ).isEmpty()


def test_job_detects_sample_contamination_without_false_positives(spark, data_root):
    sql = "SELECT doc_id, item_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"
    exact_matches = set(collect_sorted_rows(run_sql(sql, data_root / "sf0.01")))
    overlaps = collect_sorted_rows(benchmark_overlaps(spark, str(data_root / "sf0.01")))
    assert (
        exact_matches
        and exact_matches <= {row[:2] for row in overlaps}
        and min(row[-1] for row in overlaps) > 0.5
    )
