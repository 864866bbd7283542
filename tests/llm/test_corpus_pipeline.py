"""End-to-end tests for the five pipeline stages, using a synthetic corpus with one test case per stage."""

import pytest

import corpus_pipeline
from tachoflow.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from tachoflow.session import materialize
from tests.compare import assert_rows_equal
from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text
from tests.samples import append_parquet_file

FOOTER = generate_text(900, 12)
ITEM = generate_text(901, 30)
CLEAN_DOCS = {
    n: generate_text(n, 30 + 7 * (n % 40)) + (f"\n{FOOTER}" if n < 106 else "")
    for n in range(100, 160)
}
JUNK_DOCS = {
    n: generate_text(n, 30 + 7 * (n % 40)).replace(" ", "$$$ ") for n in range(200, 240)
}
COPY = {300: CLEAN_DOCS[150].replace(" ", "  ")}
LEAK = {301: f"{generate_text(301, 50)} {ITEM}"}


def write_corpus(data_dir, texts):
    docs = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id not in JUNK_DOCS)} for doc_id in texts
    ]
    for table, rows in (
        (DOCUMENTS, docs),
        (LABELS, labels),
        (BENCHMARK, [{"item_id": 0, "text": ITEM}]),
    ):
        append_parquet_file(data_dir / f"{table.name}.parquet", rows, table.schema)
    return str(data_dir)


@pytest.fixture
def corpus(tmp_path) -> str:
    return write_corpus(tmp_path, CLEAN_DOCS | JUNK_DOCS | COPY | LEAK)


def test_each_stage_removes_only_its_target_content(spark, corpus):
    docs_df, removed_ids = DOCUMENTS.read(spark, corpus), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, corpus))
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids.append(
            {
                row.doc_id
                for row in docs_df.join(filtered_df, "doc_id", "anti").collect()
            }
        )
        docs_df = filtered_df
    assert removed_ids == [set(JUNK_DOCS), set(), set(COPY), set(LEAK)]
    expected_texts = {
        n: text if n == 105 else text.removesuffix(f"\n{FOOTER}")
        for n, text in CLEAN_DOCS.items()
    }
    assert_rows_equal(
        docs_df.select("doc_id", "text", "n_chars"),
        [(n, text, len(text)) for n, text in expected_texts.items()],
    )


def test_pipeline_packs_retained_documents(spark, corpus):
    assert_rows_equal(
        corpus_pipeline.run(spark, corpus).select("doc_id", "piece"),
        [(doc_id, 0) for doc_id in CLEAN_DOCS],
    )


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).isEmpty()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_conflicting_column_names(spark, corpus, name):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    result_pdf = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus).toPandas()
    assert 7 in result_pdf.doc_id.values
    if name != "best_fit_packing":
        assert list(result_pdf.columns) == docs_df.columns and (
            result_pdf[docs_df.columns[2:]] == "extra"
        ).all(axis=None)
