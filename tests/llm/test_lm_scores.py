"""Tests for context tree weighting against its textbook recursion, and for the unigram baseline against raw counts."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tachoflow.llm import lm_scores
from tachoflow.llm.jobs import language_model_scores
from tachoflow.llm.lm_scores import score_texts
from tests.compare import assert_rows_equal
from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text, split_words


def bit_contexts(text, depth):
    """Yield (bit prefix, preceding bytes nearest first, bit, count) for each bit in each distinct n-gram's last byte."""
    data = (
        b"\xfe" * depth
        + "".join(f"{word} " for word in split_words(text)).encode()
        + b"\xff"
    )
    ngram_counts = Counter(data[i : i + depth + 1] for i in range(len(data) - depth))
    for ngram, count in ngram_counts.items():
        bits = f"{ngram[-1]:08b}"
        for i in range(8):
            yield bits[:i], ngram[-2::-1], int(bits[i]), count


class ReferenceContextTree:
    """Reference CTW model: P(bit) is the ratio of the training data's weighted probability with and without that bit."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        for text in texts:
            for prefix, context, bit, count in bit_contexts(text, depth):
                for order in range(depth + 1):
                    self.counts[prefix, context[:order]][bit] += count
                    self.children[prefix, context[:order]].add(context[: order + 1])
        self.log_weighted = cache(self.log_weighted)

    def log_weighted(self, prefix, node, context=None, bit=None):
        zeros, ones = (
            count + (bit == value)
            for value, count in enumerate(self.counts[prefix, node])
        )
        node_log_prob = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) == self.depth:
            return node_log_prob
        path_children = {context[: len(node) + 1]} if context else set()
        children_log_prob = sum(
            self.log_weighted(prefix, child)
            for child in self.children[prefix, node] - path_children
        )
        children_log_prob += sum(
            self.log_weighted(prefix, child, context, bit) for child in path_children
        )
        return np.logaddexp(node_log_prob, children_log_prob) - math.log(2)

    def log10(self, text):
        log_probs = (
            count
            * (
                self.log_weighted(prefix, b"", context, bit)
                - self.log_weighted(prefix, b"")
            )
            for prefix, context, bit, count in bit_contexts(text, self.depth)
        )
        return sum(log_probs) / math.log(10)


@pytest.mark.parametrize(("depth", "block_bytes"), [(2, 1 << 20), (4, 20_000)])
def test_scores_match_brute_force(spark, depth, block_bytes):
    docs = [
        *EDGE_CASE_DOCS,
        *[(n, generate_text(n, 40).title()) for n in range(20, 40)],
    ]
    train_texts = [text for doc_id, text in docs if doc_id is not None and doc_id % 4]
    tree = ReferenceContextTree(train_texts, depth)
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )

    def build_expected_row(doc_id, text):
        token_freqs = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_freqs
        )
        held_out = doc_id is None or doc_id % 4 == 0
        return (
            doc_id,
            held_out,
            len(token_freqs),
            sum(map(bool, token_freqs)),
            counts.total(),
            base_score,
            tree.log10(text),
        )

    scores_df = score_texts(
        documents(spark, docs), col("doc_id") % 4 != 0, depth, block_bytes
    )
    assert_rows_equal(
        scores_df.drop("bits_per_byte"), [build_expected_row(*doc) for doc in docs]
    )


def test_ngrams_are_independent_of_batch_size(monkeypatch):
    tokens = lm_scores._tokens(
        pa.record_batch({"text": [b"some words here", b"", b"and more"]})
    )

    def collect_ngrams_by_doc():
        batches = list(lm_scores._iter_grams(tokens, 3))
        return [
            [
                ngram
                for ngrams, offsets in batches
                for ngram in ngrams[offsets[i] : offsets[i + 1]]
            ]
            for i in range(3)
        ]

    expected = collect_ngrams_by_doc()
    monkeypatch.setattr(lm_scores, "GRAMS_AT_ONCE", 2)
    assert collect_ngrams_by_doc() == expected and list(map(len, expected)) == [
        17,
        1,
        10,
    ]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = score_texts(documents(spark, [(1, "ab c")]), lit(False))
    assert_rows_equal(
        scores_df.select("n_known", "train_tokens", "base_score", "bits_per_byte"),
        [(0, 0, 0, 8)],
    )
    assert score_texts(documents(spark, []), lit(True)).isEmpty()


def test_job_compresses_held_out_sample_documents(spark, data_root):
    scores_pdf = language_model_scores(spark, str(data_root / "sf0.001")).toPandas()
    assert len(scores_pdf) == 200 and 5 < scores_pdf.held_out.sum() < 40
    assert scores_pdf[scores_pdf.held_out].bits_per_byte.median() < 3.2
