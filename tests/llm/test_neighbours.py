"""Tests for nearest-neighbour graph construction and search against brute-force k-NN."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tachoflow.llm.graph_search import search_graph
from tachoflow.llm.jobs import nearest_neighbours
from tachoflow.llm.neighbour_graph import build_graph
from tests.compare import assert_rows_equal, collect_sorted_rows


def make_embeddings_df(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float32()))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors, "node": ids, "score": ids})
    )


def brute_force_knn(ids, vectors, query_ids, k):
    ids, vectors = np.array(ids), np.array(vectors, np.float32).astype(np.float64)
    for query_id in query_ids:
        scores = vectors @ vectors[ids == query_id][0]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        )


def recall(actual, expected) -> float:
    ground_truth = {
        (query_id, vec_id, round(score, 9)) for query_id, _, vec_id, score in expected
    }
    return len(
        ground_truth
        & {(query_id, vec_id, round(score, 9)) for query_id, _, vec_id, score in actual}
    ) / len(ground_truth)


@pytest.fixture
def dealt(spark, monkeypatch):
    """Return an accumulator that counts the rows shuffled by `repartitionById`."""
    shuffled_rows = spark.sparkContext.accumulator(0)
    df_class = type(spark.range(0))
    original_repartition = df_class.repartitionById

    def count_rows(batches):
        for batch in batches:
            shuffled_rows.add(len(batch))
            yield batch

    monkeypatch.setattr(
        df_class,
        "repartitionById",
        lambda df, *args: original_repartition(
            df.mapInArrow(count_rows, df.schema), *args
        ),
    )
    return shuffled_rows


def test_job_achieves_high_recall_on_sample_data(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1/embeddings.parquet").to_pydict()
    query_ids = [vec_id for vec_id in embeddings["vec_id"] if vec_id % 20 == 0]
    actual = collect_sorted_rows(nearest_neighbours(spark, str(data_root / "sf0.1")))
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in sorted(query_ids) for rank in range(1, 21)
    ]
    assert (
        recall(
            actual,
            brute_force_knn(
                embeddings["vec_id"], embeddings["embedding"], query_ids, 20
            ),
        )
        >= 0.95
    )


def test_nn_descent_and_narrow_beam_search_achieve_high_recall_on_clustered_data(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(12, 10))[rng.integers(12, size=1500)] + 0.4 * rng.normal(
        size=(1500, 10)
    )
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    graph = build_graph(embeddings_df, degree=10)

    adjacency = dict(collect_sorted_rows(graph.links))
    true_pairs = [
        (node, neighbour)
        for node, _, neighbour, _ in brute_force_knn(
            range(1500), vectors, range(0, 1500, 5), 5
        )
    ]
    assert (
        np.mean([neighbour in adjacency[node] for node, neighbour in true_pairs]) > 0.8
    )
    actual = collect_sorted_rows(
        search_graph(graph, embeddings_df.where("vec_id % 20 = 0"), k=10, beam=1)
    )
    assert (
        recall(actual, brute_force_knn(range(1500), vectors, range(0, 1500, 20), 10))
        >= 0.9
    )


def test_handles_duplicates_ties_and_invalid_rows(spark):
    valid_rows = [(n, [1.0, 0.0]) for n in range(100, 400)] + [
        (1, [0.0, 1.0]),
        (2, [3e38, 1.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    embeddings_df = make_embeddings_df(
        spark,
        [
            *valid_rows[:-1],
            (3, [-1.0]),
            valid_rows[0],
            (None, [9.0, 9.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    neighbours_df = search_graph(
        build_graph(embeddings_df),
        embeddings_df.where("vec_id <= 101 OR vec_id = 399"),
        k=4,
    )
    assert_rows_equal(
        neighbours_df,
        brute_force_knn(*zip(*valid_rows, strict=True), [1, 2, 3, 100, 101, 399], 4),
    )


def test_handles_fewer_than_k_candidates(spark):
    for rows, expected in (
        ([], []),
        ([(0, [1.0]), (1, [2.0])], [(0, 1, 1, 2.0), (1, 1, 0, 2.0)]),
    ):
        embeddings_df = make_embeddings_df(spark, rows)
        assert_rows_equal(
            search_graph(build_graph(embeddings_df), embeddings_df, k=20), expected
        )


def test_does_not_shuffle_a_row_per_neighbour_or_candidate(spark, dealt, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    vectors = np.random.default_rng(7).normal(size=(3000, 8))
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    graph = build_graph(embeddings_df, max_passes=2)
    build_shuffled_rows = dealt.value
    assert 0 < build_shuffled_rows < 3 * len(vectors)

    actual = collect_sorted_rows(
        search_graph(graph, embeddings_df.where("vec_id % 100 = 0"), k=10)
    )
    assert 0 < dealt.value - build_shuffled_rows < 3 * len(vectors)
    assert (
        recall(actual, brute_force_knn(range(3000), vectors, range(0, 3000, 100), 10))
        >= 0.95
    )


def test_preserves_double_precision_and_accepts_higher_dimensional_query(spark):
    schema = "vec_id long, embedding array<double>"
    embeddings_df = spark.createDataFrame(
        [(n, [1.0 + n * 2.0**-36]) for n in range(40)], schema
    )
    neighbours_df = search_graph(
        build_graph(embeddings_df),
        spark.createDataFrame([(99, [1.0, 5.0])], schema),
        k=2,
    )
    assert collect_sorted_rows(neighbours_df) == [
        (99, 1, 39, 1.0 + 39 * 2.0**-36),
        (99, 2, 38, 1.0 + 38 * 2.0**-36),
    ]
