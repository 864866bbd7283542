"""Tests for the rule ensemble, and for the quality classifier on held-out labels."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, struct, when

from tachoflow.llm.corpus import DOCUMENTS, LABELS, is_held_out
from tachoflow.llm.jobs import train_quality_classifier, quality_scores
from tachoflow.llm.quality import fit_quality_rules, filter_by_quality, score_quality
from tachoflow.llm.rule_ensemble import RuleEnsemble, evaluate_rule
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    assert_no_python_udfs,
    documents,
    generate_text,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_sparse_ensemble_learns_conjunction_and_spark_scores_match_numpy(spark):
    features = dict(
        zip("abcd", np.random.default_rng(1).random((4, 4000)), strict=True)
    )
    labels = ((features["a"] > 0.3) & (features["b"] <= 0.6)).astype(float)
    model = RuleEnsemble.fit(
        {name: values[:3000] for name, values in features.items()}, labels[:3000]
    )

    log_odds = model.intercept + sum(
        weight * evaluate_rule(rule, features) for rule, weight in model.weights.items()
    )
    assert (
        len(model.weights) < 30
        and np.mean((log_odds[3000:] > 0) == labels[3000:]) > 0.99
    )
    scores_df = spark.createDataFrame(pd.DataFrame(features)).select(
        model.probability(struct(*features))
    )
    assert np.allclose(scores_df.toArrow()[0], 1 / (1 + np.exp(-log_odds)))


def test_job_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores_df = quality_scores(spark, data_dir)
    assert_no_python_udfs(scores_df)
    held_out_pdf = (
        scores_df.where("held_out")
        .join(LABELS.read(spark, data_dir), "doc_id")
        .toPandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    flipped_label = when(is_held_out(5), 1 - col("quality")).otherwise(col("quality"))
    LABELS.read(spark, data_dir).withColumn("quality", flipped_label).write.parquet(
        LABELS.path(tmp_path)
    )
    DOCUMENTS.read(spark, data_dir).repartition(3).write.parquet(
        DOCUMENTS.path(tmp_path)
    )
    assert train_quality_classifier(spark, str(tmp_path)) == train_quality_classifier(
        spark, data_dir
    )


def test_scores_edge_cases_and_drops_low_quality_documents(spark):
    clean_docs = [(n, generate_text(n, 20 + n % 70)) for n in range(100, 160)]
    junk_docs = [
        (n, generate_text(n, 20 + n % 70).replace(" ", "### ")) for n in range(200, 240)
    ]
    labels = [(n, int(n < 200)) for n, _ in clean_docs + junk_docs] + [
        (None, 1),
        (1, None),
        (100, 1),
        (999, 0),
        (2, 7),
    ]
    docs_df = documents(spark, [*EDGE_CASE_DOCS, *clean_docs, *junk_docs])
    model = fit_quality_rules(docs_df, make_labels_df(spark, labels), sample_rows=80)

    assert (
        score_quality(docs_df, model).where(col("score").between(0, 1)).count()
        == docs_df.count()
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert_rows_equal(
        filtered_df.where("doc_id BETWEEN 100 AND 999"), documents(spark, clean_docs)
    )
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.where("doc_id = 9").count() == 2
    )
    assert filter_by_quality(documents(spark, []), model).isEmpty()


def test_empty_or_single_class_labels_produce_constant_score(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS[:3])
    for labels, expected_score in (([], 0.5), ([(1, 1), (2, 1)], 0.75)):
        model = fit_quality_rules(docs_df, make_labels_df(spark, labels))
        assert_rows_equal(
            score_quality(docs_df, model).select("score"), [(expected_score,)] * 3
        )
