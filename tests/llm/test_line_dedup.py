"""Tests for line deduplication against reference SQL and handwritten cases, and for its sorted-run index."""

from pyspark.sql.functions import col, md5, unhex

from tachoflow.llm.jobs import line_dedup_report
from tachoflow.llm.line_dedup import drop_common_lines, hash_lines
from tachoflow.llm.line_index import LineIndex
from tachoflow.plans import get_reference_sql
from tests.compare import assert_rows_equal, normalized_column_types, run_sql
from tests.llm.samples import EDGE_CASE_DOCS, assert_no_python_udfs, documents

FOOTER = "A made-up footer of exactly forty ünits."
SHORT_FOOTER = FOOTER[:-1]


def test_job_matches_reference_sql(spark, data_root):
    report_df = line_dedup_report(spark, str(data_root / "sf0.01"))
    assert_no_python_udfs(report_df)
    actual = report_df.toArrow()
    expected = run_sql(get_reference_sql(line_dedup_report), data_root / "sf0.01")
    assert (
        normalized_column_types(actual) == normalized_column_types(expected)
        and sum(expected["n_dropped"].to_pylist()) > 100
    )
    assert_rows_equal(actual, expected)


def test_handles_thresholds_ties_and_edge_cases(spark, finely_cut):
    line_in_four_docs = f"{FOOTER} four"
    non_ascii_case_variant = FOOTER.replace("ü", "Ü")
    cases = [
        (None, f"a\n{FOOTER}", "a", 1),
        (
            20,
            f"\t{FOOTER.replace('made', 'MADE')} \r\nb\n{SHORT_FOOTER}\n",
            f"b\n{SHORT_FOOTER}\n",
            1,
        ),
        (
            21,
            f"{FOOTER}\n{line_in_four_docs}\n{SHORT_FOOTER}\n{FOOTER}",
            f"{line_in_four_docs}\n{SHORT_FOOTER}",
            2,
        ),
        (
            21,
            f"{FOOTER}\n{line_in_four_docs}\n{SHORT_FOOTER}\n{FOOTER}",
            f"{line_in_four_docs}\n{SHORT_FOOTER}",
            2,
        ),
        (22, "\n".join([FOOTER] * 20_000), "", 20_000),
        (23, f"{FOOTER}\n{SHORT_FOOTER}\n{FOOTER}", None, 0),
        *[
            (
                doc_id,
                f"{line_in_four_docs}\n{SHORT_FOOTER}\n{non_ascii_case_variant}",
                None,
                0,
            )
            for doc_id in (24, 25, 26)
        ],
        *[(doc_id, text, None, 0) for doc_id, text in EDGE_CASE_DOCS],
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    deduped_df = drop_common_lines(docs_df, batches=20)
    assert deduped_df.columns == [*docs_df.columns, "n_lines", "n_dropped"]
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped", "lines"),
        [
            (
                n,
                deduped if n_dropped else text,
                (text or "").count("\n") + 1,
                n_dropped,
                "extra",
            )
            for n, text, deduped, n_dropped in cases
        ],
    )
    assert drop_common_lines(documents(spark, [])).isEmpty()


def batch(spark, *doc_ids):
    return hash_lines(
        documents(
            spark, [(doc_id, f"{FOOTER}\n{FOOTER} {doc_id}") for doc_id in doc_ids]
        )
    )


def test_index_compacts_runs_by_level_and_resumes_after_reopening(spark, tmp_path):
    with LineIndex(spark, str(tmp_path), min_docs=3, fanout=2) as index:
        index.add(batch(spark, 8, 9))
        assert index.common_lines().isEmpty()
        index.add(batch(spark, 7))
        index.add(batch(spark, 5, 6))
        assert [(run.level, spark.table(run.table).count()) for run in index.runs] == [
            (1, 4),
            (0, 2),
        ]
        assert_rows_equal(index.common_lines().select("keeper"), [(9,)])
    assert len(list(tmp_path.iterdir())) == 2 and not spark.catalog.listTables(
        pattern="line_run_*"
    )

    (tmp_path / "run-3-4-level0-buckets8-unfinished").mkdir()
    with LineIndex(spark, str(tmp_path), min_docs=3, fanout=2) as index:
        assert index.batch_count == 3
        index.add(batch(spark, 12))
        assert [run.level for run in index.runs] == [2]
        assert_rows_equal(index.common_lines().select("keeper"), [(12,)])


def test_batch_merge_does_not_shuffle_existing_run(spark, tmp_path, monkeypatch):
    plans, original_write = [], LineIndex._write

    def capture_plan_and_write(self, counts_df, *args):
        plans.append(counts_df._jdf.queryExecution().executedPlan().toString())
        return original_write(self, counts_df, *args)

    monkeypatch.setattr(LineIndex, "_write", capture_plan_and_write)
    lines_df = spark.range(100).withColumn("hash", unhex(md5(col("id").cast("string"))))
    with LineIndex(spark, str(tmp_path), min_docs=1) as index:
        index.add(lines_df.where("id < 50"))
        index.add(lines_df.where("id >= 50"))
    batch_plan, _, run_plan = plans[1].partition("Range (")
    assert "SortMergeJoin" in batch_plan and "LeftAnti" in batch_plan
    assert "Bucketed: true" in run_plan and "Exchange" not in run_plan
