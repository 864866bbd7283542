"""Classify document quality with a few interpretable rules based only on text statistics."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    xxhash64,
)

from tachoflow.llm.corpus import nest_row, unnest_row, text_or_empty
from tachoflow.llm.rule_ensemble import RuleEnsemble
from tachoflow.operators.ingest import with_column_computed_once

SAMPLE_ROWS = 20_000
MIN_QUALITY_SCORE = 0.3


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> RuleEnsemble:
    """Fit rules that predict `quality`, which is 1 for high-quality text and 0 for low-quality text.

    Labels with any other value, a null ID or no matching document are ignored. Duplicate IDs count once,
    with their lowest label. If there are no valid labels, every text scores 0.5.

    Args:
        sample_rows: the maximum number of labelled documents to train on. They are sampled by a hash of their ID;
            only their IDs are broadcast and only their statistics are collected.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sample = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(sample_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = (
        _with_statistics(texts)
        .groupBy("doc_id", "quality")
        .agg(F.min("statistics").alias("statistics"))
    )
    table = (
        examples.select("doc_id", "quality", "statistics.*").toArrow().sort_by("doc_id")
    )
    features = {name: table[name].to_numpy() for name in table.column_names[2:]}
    return RuleEnsemble.fit(features, table["quality"].to_numpy().astype(np.float64))


def score_quality(docs: DataFrame, rules: RuleEnsemble) -> DataFrame:
    """Add `score`, the probability that the text is high quality. Null and empty texts are scored too."""
    return unnest_row(_with_score(docs, rules), score=col("score"))


def filter_by_quality(
    docs: DataFrame, rules: RuleEnsemble, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged. Rows are scored independently, duplicates too."""
    return unnest_row(_with_score(docs, rules).where(col("score") >= min_score))


def _with_score(docs: DataFrame, rules: RuleEnsemble) -> DataFrame:
    features_df = _with_statistics(nest_row(docs, text_or_empty().alias("text")))
    return features_df.withColumn("score", rules.probability(col("statistics")))


def _with_statistics(texts: DataFrame) -> DataFrame:
    """Add `statistics`, a struct of non-null numeric features computed over the full text."""
    words = col("words")
    n_chars = length("text")
    n_words = size("words")

    def safe_divide(count: Column, total: Column) -> Column:
        return count / greatest(total, lit(1))

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    consecutive_repeats = F.filter(
        words, lambda word, index: word == get(words, index + 1)
    )
    statistics = {
        "words": n_words,
        "word_length": safe_divide(n_chars, n_words),
        "words_per_line": safe_divide(n_words, size(split("text", "\n"))),
        "repeated_word_share": safe_divide(
            n_words - size(array_distinct(words)), n_words
        ),
        "stutter_share": safe_divide(size(consecutive_repeats), n_words),
        "shouted_word_share": safe_divide(count_matches(r"\p{Lu}{2,}"), n_words),
        "symbols_per_word": safe_divide(count_matches(r"[!#$%&*<=>^_`{|}~]"), n_words),
        "digit_share": safe_divide(count_matches("[0-9]"), n_chars),
    }
    statistics_struct = struct(
        *[value.cast("double").alias(name) for name, value in statistics.items()]
    )
    tokenized_df = with_column_computed_once(
        texts, "words", regexp_extract_all("text", lit(r"\S+"), 0)
    )
    return with_column_computed_once(
        tokenized_df, "statistics", statistics_struct
    ).drop("words")
