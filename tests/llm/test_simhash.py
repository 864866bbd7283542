"""Test SimHash fingerprints, links and connected components against a brute-force pairwise comparison."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, spark_partition_id, when, zeroifnull
from xxhash import xxh64_intdigest

from tachoflow.llm import hamming
from tachoflow.llm.components import _large_star, find_connected_components
from tachoflow.llm.hamming import link_fingerprints
from tachoflow.llm.jobs import near_duplicate_groups
from tachoflow.llm.scratch import scratch_space
from tachoflow.llm.simhash import drop_near_duplicates, group_near_duplicates
from tachoflow.session import scoped_settings
from tests.compare import assert_rows_equal
from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text, split_words


def simhash(text) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def brute_force_components(values, radius) -> list[set[int]]:
    groups: list[set[int]] = []
    for value in set(values):
        adjacent = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= radius for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return groups


def expected_groups(docs):
    rows = [(doc_id, simhash(text)) for doc_id, text in docs]
    for group in brute_force_components([value for _, value in rows], 4):
        min_id = min(
            (doc_id for doc_id, value in rows if value in group and doc_id is not None),
            default=None,
        )
        yield from ((doc_id, value, min_id) for doc_id, value in rows if value in group)


def clustered_fingerprints() -> list[int]:
    rng = random.Random(6)
    values = [0, 2**64 - 1, 2**63]
    for _ in range(400):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5, 5, 20]))
        )
        values.append(rng.choice(values) ^ flip_mask)
    return values


def compute_roots(spark, values, radius, **options):
    fingerprints = spark.createDataFrame(
        [(signed(value),) for value in set(values)], "fingerprint long"
    )
    with scratch_space(spark, "test") as scratch:
        links = link_fingerprints(
            scratch.store(fingerprints), radius, scratch, **options
        )
        return find_connected_components(links, scratch).toArrow()


def expected_roots(values, radius):
    groups = [
        sorted(map(signed, group)) for group in brute_force_components(values, radius)
    ]
    return [(value, group[0]) for group in groups for value in group[1:]]


@pytest.mark.parametrize("radius", [3, 4])
def test_linked_components_match_brute_force(spark, radius):
    values = clustered_fingerprints()
    assert_rows_equal(
        compute_roots(spark, values, radius, bucket_variants=600_000),
        expected_roots(values, radius),
    )


def test_oversized_bucket_is_split_until_within_limit(spark, monkeypatch):
    max_variant_counts = []
    link_buckets = hamming._link_buckets

    def link_buckets_spy(rows, bits, radius):
        ball_sizes = lit(
            [hamming._hamming_ball_size(64 - bits, 2 - flips) for flips in range(3)]
        )
        variants = rows.groupBy("bucket").agg(
            F.sum(get(ball_sizes, hamming._count_flipped_bits(bits))).alias("variants")
        )
        max_variant_counts.append(
            variants.agg(zeroifnull(F.max("variants"))).first()[0]
        )
        return link_buckets(rows, bits, radius)

    monkeypatch.setattr(hamming, "_link_buckets", link_buckets_spy)
    values = [value >> 6 << 6 for value in clustered_fingerprints()]
    assert_rows_equal(
        compute_roots(spark, values, 4, bucket_variants=400_000),
        expected_roots(values, 4),
    )
    assert len(max_variant_counts) > 1 and max(max_variant_counts) <= 400_000


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(2).sample(range(200), 200)
    pairs = [
        *zip(chain, chain[1:], strict=False),
        *[(5000, leaf) for leaf in range(1000, 3000)],
    ]
    links = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "node long, root long"
    )
    with scratch_space(spark, "test") as scratch:
        assert_rows_equal(
            find_connected_components(links, scratch).groupBy("root").count(),
            [(0, 199), (1000, 2000)],
        )


def test_skewed_root_is_spread_across_partitions(spark, finely_cut):
    node = col("id")
    root = when(node % 3 == 0, 1).otherwise(node - 1)
    links = spark.range(1, 30_001, numPartitions=32).select(
        node.alias("node"), root.alias("root")
    )
    large_cluster_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, large_cluster_conf):
        relinked = (
            _large_star(links).withColumn("task", spark_partition_id()).toPandas()
        )
    assert len(relinked) == 30_000 and (relinked["root"] == 0).sum() == 10_002
    assert relinked["task"].value_counts().max() < 3000


def test_groups_edge_case_docs_and_near_duplicates(spark, finely_cut):
    original = generate_text(9, 1500)
    docs = [
        *EDGE_CASE_DOCS,
        (30, original),
        (31, f"{original} more"),
        (32, original.replace("ta", "TA")),
        (None, original),
    ]
    docs += [
        (33, generate_text(8, 40_000)),
        *[(n, "the same short text") for n in range(100, 400)],
    ]
    expected = list(expected_groups(docs))
    assert {min_id for doc_id, _, min_id in expected if doc_id in (30, 31, 32)} == {30}
    assert_rows_equal(
        group_near_duplicates(documents(spark, docs)),
        [(doc_id, signed(value), min_id) for doc_id, value, min_id in expected],
    )
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_deduplication_keeps_one_row_with_min_id_per_group(spark):
    deduplicated = drop_near_duplicates(documents(spark, EDGE_CASE_DOCS[:10]))
    assert_rows_equal(
        deduplicated,
        documents(
            spark, [doc for doc in EDGE_CASE_DOCS[:9] if doc[0] not in (2, 3, 8)]
        ),
    )


def test_duplicate_rows_do_not_shuffle_unique_docs(spark):
    unique_docs = [
        (doc_id, generate_text(doc_id, 50))
        for doc_id in random.Random(4).sample(range(1, 1000), 40)
    ]
    duplicate_docs = [(0, generate_text(0, 50)), (None, generate_text(1000, 50))]
    deduplicated = drop_near_duplicates(
        documents(spark, [*unique_docs, *duplicate_docs * 3])
    ).select("doc_id", "text")
    assert_rows_equal(deduplicated, unique_docs + duplicate_docs)
    assert [
        tuple(row) for row in deduplicated.collect() if row["doc_id"]
    ] == unique_docs


def test_job_groups_sample_documents(spark, data_root):
    sample_docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    expected = expected_groups(
        zip(sample_docs["doc_id"], sample_docs["text"], strict=True)
    )
    groups = near_duplicate_groups(spark, str(data_root / "sf0.001"))
    assert_rows_equal(
        groups,
        [(doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected],
    )
