"""Tests for global row numbering, the Feistel permutation and sharding."""

from functools import reduce

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tachoflow.llm.__main__ import main
from tachoflow.llm.jobs import shard_manifest
from tachoflow.llm.numbering import add_row_numbers
from tachoflow.llm.sharding import assign_shards, shuffled_position, write_shards
from tachoflow.session import scoped_settings
from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.llm.samples import EDGE_CASE_DOCS, assert_no_python_udfs, documents


def test_positions_are_a_permutation_for_any_row_count(spark):
    sizes = [1, 2, 3, 5, 16, 17, 1001]
    dfs = [
        spark.range(size).select(lit(size), shuffled_position(col("id"), size))
        for size in sizes
    ]
    assert_rows_equal(
        reduce(DataFrame.union, dfs),
        [(size, pos) for size in sizes for pos in range(size)],
    )


def test_positions_are_uncorrelated_with_row_numbers_and_across_seeds(spark):
    positions = [
        shuffled_position(col("id"), 5003, seed).alias(f"seed{seed}") for seed in (0, 1)
    ]
    correlations = (
        spark.range(5003).select("id", *positions).toPandas().corr().to_numpy()
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.05


def test_row_numbering_splits_skewed_key_across_partitions(spark):
    skewed_df = spark.range(6000).withColumn(
        "key", when(col("id") % 3 == 0, 77).otherwise(col("id"))
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df, row_count = add_row_numbers(skewed_df, col("key"), col("id"))
        result_pdf = (
            numbered_df.withColumn("task", spark_partition_id())
            .toPandas()
            .sort_values("number")
        )
    assert (
        row_count == 6000
        and result_pdf.number.tolist() == list(range(6000))
        and result_pdf.key.is_monotonic_increasing
    )
    assert result_pdf[result_pdf.key == 77].task.nunique() >= 4


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    sharded_df = assign_shards(docs_df, shards=4, seed=7)
    assert_rows_equal(
        sharded_df.select("shard", "slot"),
        [(pos % 4, pos // 4) for pos in range(len(EDGE_CASE_DOCS))],
    )
    assert_rows_equal(sharded_df.drop("shard", "slot"), docs_df.drop("shard", "slot"))
    expected = collect_sorted_rows(sharded_df)
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_rows_equal(
            assign_shards(documents(spark, EDGE_CASE_DOCS[::-1]), shards=4, seed=7),
            expected,
        )
    assert assign_shards(documents(spark, [])).isEmpty()


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, [(n, str(n)) for n in range(50)]), 2),
        str(tmp_path / "out"),
    )
    files = sorted((tmp_path / "out/shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(25))


def test_cli_writes_manifest(spark, data_root, tmp_path):
    with scoped_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(
            [
                "shard_manifest",
                "--data",
                str(data_root / "sf0.001"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
    assert pq.read_table(tmp_path / "out").num_rows == 200


def test_job_assigns_every_sample_document_to_a_shard(spark, data_root):
    manifest_df = shard_manifest(spark, str(data_root / "sf0.001"))
    assert_no_python_udfs(manifest_df)
    expected_sizes = run_sql(
        "SELECT doc_id, strlen(text) + 1 FROM documents", data_root / "sf0.001"
    )
    assert_rows_equal(manifest_df.select("doc_id", "size"), expected_sizes)
    assert_rows_equal(
        manifest_df.select("law", "shard", "slot"),
        [("rows", pos % 16, pos // 16) for pos in range(200)],
    )
