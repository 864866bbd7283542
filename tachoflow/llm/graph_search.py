"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a beam of the best nodes it has seen. Each step joins the best open (unexpanded) nodes with
their links, sends the query to the shards that hold those neighbours' vectors, and merges the candidates that
score high enough into the beam. Candidates are therefore shuffled as ids rather than vectors. A search finishes
when its beam has no open nodes. Recall is then measured against brute force, and the beams are widened until
it reaches the target.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tachoflow.llm.arrays import sizes_to_offsets, flatten_lists, segment_ids
from tachoflow.llm.blocks import group_by_block, cogroup_blocks, with_block
from tachoflow.llm.neighbour_graph import (
    BLOCK_ROWS,
    NeighbourGraph,
    Points,
    filter_valid_vectors,
)
from tachoflow.llm.parcels import (
    SMALL_ARROW_BATCH_CONF,
    build_lookup_requests,
    get_block_id,
    query_shards,
    distinct_nodes,
    pack_messages,
    to_padded_matrix,
    message_schema,
    build_shards,
    unpack_column,
)
from tachoflow.llm.scratch import ScratchDir, scratch_space
from tachoflow.session import materialize, scoped_settings

BEAM_WIDTH = 192
MIN_RECALL = 0.95
RECALL_SAMPLE_SIZE = 256

# Maximum vector components or links per shard, and approximate links traversed per block of searches in one step.
VALUES_PER_SHARD = 1 << 22
LINKS_PER_BLOCK = 1 << 22
# Split a block into at most this many parts to use idle cores. Smaller parts are not worth the task overhead.
MAX_BLOCK_PARTS = 4

CANDIDATES_SCHEMA = message_schema("asker", "row", "query", "to_match", "size", "place")
SCORED_SCHEMA = message_schema("row", "node", "score")

log = logging.getLogger(__name__)


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = BEAM_WIDTH,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, `rank`, `vec_id`, `score`.

    All neighbours are returned if there are fewer than `k`. The score is the double-precision inner product of the
    original vectors, with ties broken by the smaller id. A query never matches its own id. Invalid queries produce
    no rows, and both queries and graph rows are deduplicated.

    Args:
        queries: DataFrame with `vec_id` and `embedding` columns. Queries need not be in the graph.
        beam: Initial beam width, in nodes per query.
        min_recall: Required recall of the true nearest neighbours, measured on at most `RECALL_SAMPLE_SIZE` queries.
    """
    spark = queries.sparkSession
    points = graph.points
    beam = max(beam, 2 * (k + 1))
    valid_queries = (
        filter_valid_vectors(queries).distinct().withColumnRenamed("vec_id", "query_id")
    )
    entry_points = array_union(
        array_compact(array("node")), points.random_nodes(col("query_id"), k + 1)
    )
    empty_beam_cols = array().cast("array<long>").alias("beam"), array().cast(
        "array<double>"
    ).alias("scores")

    with scratch_space(spark, "graph-search") as scratch, scoped_settings(
        spark, SMALL_ARROW_BATCH_CONF
    ):
        traversal = _Walk(
            beam,
            _choose_shard_count(graph),
            np.dtype((points.node_kind, (graph.max_links,))),
            points.vector_kind,
        )
        links = scratch.store(
            build_shards(
                graph.links, "links", traversal.links_kind, traversal.shelf_count, -1
            )
        )
        vectors = scratch.store(
            build_shards(
                points.nodes, "embedding", traversal.vector_kind, traversal.shelf_count
            )
        )
        query_nodes = valid_queries.join(points.nodes, "embedding", "left").withColumn(
            "search", monotonically_increasing_id()
        )
        searches = query_nodes.select(
            "search",
            "query_id",
            "embedding",
            *empty_beam_cols,
            entry_points.alias("open"),
        )
        searches = scratch.store(searches)
        while True:
            searches = _run_beam_search(
                replace(traversal, beam=beam), searches, links, vectors, scratch
            )
            recall = _measure_recall(points, searches, k + 1)
            log.info("a beam of %d finds %.3f of the nearest", beam, recall)
            if recall >= min_recall or beam >= points.count:
                return materialize(_rerank(points, searches, k))
            beam *= 2
            extra_entry_points = points.random_nodes(col("query_id") + beam, beam)
            searches = scratch.store(
                searches.withColumn("open", array_union("beam", extra_entry_points))
            )


def _choose_shard_count(graph: NeighbourGraph) -> int:
    """Return the number of shards needed to hold the graph, rounded up to a multiple of the core count."""
    num_values = graph.points.count * max(graph.points.width, graph.max_links)
    cores = graph.links.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(num_values / VALUES_PER_SHARD / cores), 1) * cores


def _run_beam_search(
    traversal: "_Walk",
    searches: DataFrame,
    links: DataFrame,
    vectors: DataFrame,
    scratch: ScratchDir,
) -> DataFrame:
    """Iterate until no open nodes remain. Finished searches are excluded from later steps."""
    is_active, finished_dfs = size("open") > 0, []
    with scratch_space(searches.sparkSession, "graph-steps") as step_scratch:
        while True:
            finished_dfs.append(searches.where(~is_active))
            searches = searches.where(is_active)
            if not (num_blocks := traversal.block_count(searches)):
                return scratch.store(
                    reduce(lambda acc, df: acc.unionByName(df), finished_dfs)
                )
            searches = step_scratch.store(
                traversal.step(searches, links, vectors, num_blocks)
            )


@dataclass(frozen=True)
class _Walk:
    """Graph traversal at a fixed beam width. Within a block, a search is identified by its sorted `row` index."""

    beam: int
    shelf_count: int
    links_kind: np.dtype
    vector_kind: np.dtype

    def block_count(self, searches: DataFrame) -> int:
        """Choose the number of search blocks so that each block's beams, links and replicated queries fit in a task."""
        frontier_size = least(size("open"), lit(self.beam // 2))
        num_searches, num_visits = searches.agg(
            count("*"), zeroifnull(F.sum(frontier_size))
        ).first()
        num_links = num_visits * self.links_kind.shape[0]
        cores = searches.sparkSession.sparkContext.defaultParallelism
        num_query_values = (
            min(num_links, num_searches * self.shelf_count) * self.vector_kind.shape[0]
        )
        load = max(
            num_searches / BLOCK_ROWS,
            (num_links + 2 * num_query_values + 4 * num_searches * self.beam)
            / LINKS_PER_BLOCK,
        )
        return min(math.ceil(load / cores) * cores, math.ceil(load * MAX_BLOCK_PARTS))

    def step(
        self, searches: DataFrame, links: DataFrame, vectors: DataFrame, num_blocks: int
    ) -> DataFrame:
        """Expand each search's best open nodes, up to half the beam width."""
        schema = searches.schema.toNullable()
        searches = with_block(searches, num_blocks, "search")
        frontier = searches.select(
            "block",
            "search",
            F.slice("embedding", 1, self.vector_kind.shape[0]).alias("query"),
            coalesce(get("scores", self.beam - 1), lit(-math.inf)).alias("to_match"),
            F.slice("open", 1, self.beam // 2).alias("visited"),
        )
        requests = group_by_block(frontier, num_blocks).applyInArrow(
            lambda block: self._ask(block), message_schema("node", "asker")
        )
        adjacency = query_shards(
            links,
            self.links_kind,
            self.shelf_count,
            requests,
            self._follow,
            message_schema("node", "links"),
        )
        candidates = cogroup_blocks(
            frontier, adjacency, num_blocks, self._propose, CANDIDATES_SCHEMA
        )
        scored = query_shards(
            vectors,
            self.vector_kind,
            self.shelf_count,
            candidates,
            self._score,
            SCORED_SCHEMA,
        )
        return cogroup_blocks(searches, scored, num_blocks, self._advance, schema)

    def _ask(self, frontier: pa.Table) -> pa.Table:
        visited = flatten_lists(frontier["visited"])[0].astype(self.links_kind.base)
        return build_lookup_requests(visited, get_block_id(frontier), self.shelf_count)

    def _follow(self, links: np.ndarray, requests: pa.RecordBatch) -> pa.Table:
        nodes = unpack_column(requests, "node", self.links_kind.base)
        return pack_messages(
            unpack_column(requests, "asker", np.int32),
            node=nodes,
            links=links[nodes // self.shelf_count],
        )

    def _propose(self, frontier: pa.Table, adjacency: pa.Table) -> pa.Table:
        """Build a scoring request per shard, with each search's candidate count and shard-local candidate indices."""
        frontier = frontier.sort_by("search")
        links = unpack_column(adjacency, "links", self.links_kind)
        visited, bounds = flatten_lists(frontier["visited"])
        link_rows = pd.Index(
            unpack_column(adjacency, "node", links.dtype).astype(np.int64)
        ).get_indexer(visited)
        candidates = [
            distinct_nodes(links[link_rows[start:end]])
            for start, end in pairwise(bounds)
        ]
        local_idx, shard_ids = np.divmod(np.concatenate(candidates), self.shelf_count)
        shard_ids_by_search = np.split(
            shard_ids, sizes_to_offsets([len(nodes) for nodes in candidates])[1:-1]
        )
        sizes = np.array(
            [
                np.bincount(ids, minlength=self.shelf_count)
                for ids in shard_ids_by_search
            ],
            np.int32,
        )
        rows, target_shards = np.nonzero(sizes)
        messages = pack_messages(
            target_shards,
            asker=np.full(len(rows), get_block_id(frontier), np.int32),
            row=rows.astype(np.int32),
            query=to_padded_matrix(frontier["query"], self.vector_kind.shape[0]).astype(
                np.float64
            )[rows],
            to_match=frontier["to_match"].to_numpy()[rows],
            size=sizes[rows, target_shards],
        )
        return messages.append_column(
            "place", pack_messages(shard_ids, place=local_idx)["place"]
        )

    def _score(self, vectors: np.ndarray, candidates: pa.RecordBatch) -> pa.Table:
        """Score a shard's candidates and return those that meet the threshold for entering their search's beam."""
        local_idx = unpack_column(candidates, "place", self.links_kind.base)
        queries = unpack_column(candidates, "query", np.float64)
        bounds = sizes_to_offsets(unpack_column(candidates, "size", np.int32))
        scores = np.empty(len(local_idx))
        for query, (start, end) in zip(
            queries.reshape(len(bounds) - 1, -1), pairwise(bounds.tolist()), strict=True
        ):
            scores[start:end] = vectors.take(local_idx[start:end], axis=0) @ query
        search_idx = segment_ids(bounds)
        passing_idx = np.flatnonzero(
            scores >= unpack_column(candidates, "to_match", np.float64)[search_idx]
        )
        block_ids, rows = (
            unpack_column(candidates, name, np.int32)[search_idx[passing_idx]]
            for name in ("asker", "row")
        )
        return pack_messages(
            block_ids,
            row=rows,
            node=local_idx[passing_idx] * self.shelf_count + get_block_id(candidates),
            score=scores[passing_idx],
        )

    def _advance(self, searches: pa.Table, scored: pa.Table) -> pa.Table:
        searches, rows, frontier_size = (
            searches.sort_by("search"),
            unpack_column(scored, "row", np.int32),
            self.beam // 2,
        )
        candidates = unpack_column(scored, "node", self.links_kind.base)
        candidate_scores = unpack_column(scored, "score", np.float64)
        indices_by_search = np.split(
            np.argsort(rows, kind="stable"),
            sizes_to_offsets(np.bincount(rows, minlength=len(searches)))[1:-1],
        )

        beams, beam_scores, open_lists = (
            _to_numpy_arrays(searches[name]) for name in ("beam", "scores", "open")
        )
        for row, candidate_idx in enumerate(indices_by_search):
            visited = open_lists[row][:frontier_size]
            pending = open_lists[row][frontier_size:]
            new_idx = candidate_idx[_not_in(candidates[candidate_idx], beams[row])]
            nodes = np.append(beams[row], candidates[new_idx])
            scores = np.append(beam_scores[row], candidate_scores[new_idx])
            top_idx = np.lexsort((nodes, -scores))[: self.beam]
            closed = np.append(visited, beams[row][_not_in(beams[row], pending)])
            unscored = np.sort(pending[_not_in(pending, nodes)])
            beams[row], beam_scores[row] = nodes[top_idx], scores[top_idx]
            open_lists[row] = np.append(
                beams[row][_not_in(beams[row], closed)], unscored
            )

        state_cols = {
            "beam": pa.array(beams),
            "scores": pa.array(beam_scores),
            "open": pa.array(open_lists),
        }
        return pa.table(
            {name: searches[name] for name in ("search", "query_id", "embedding")}
            | state_cols
        )


def _to_numpy_arrays(list_col: pa.ChunkedArray) -> list[np.ndarray]:
    values, bounds = flatten_lists(list_col)
    return np.split(values, bounds[1:])[:-1]


def _not_in(nodes: np.ndarray, excluded: np.ndarray) -> np.ndarray:
    """Return a mask of the nodes not in `excluded`. Avoids `np.isin`, which has high overhead on small arrays."""
    excluded = np.sort(excluded)
    return (
        excluded.take(excluded.searchsorted(nodes), mode="clip") != nodes
        if len(excluded)
        else np.ones(len(nodes), bool)
    )


def _measure_recall(points: Points, searches: DataFrame, k: int) -> float:
    """Estimate recall@k on a query sample: the fraction of top-`k` results outscored by fewer than `k` graph nodes."""
    k, dim = min(k, points.count), points.width
    sampled_searches = searches.orderBy(xxhash64("query_id")).limit(RECALL_SAMPLE_SIZE)
    sample = sampled_searches.select(
        F.slice("embedding", 1, dim), F.slice("scores", 1, k)
    ).toArrow()
    if not (k and sample.num_rows):
        return 1.0
    queries = to_padded_matrix(sample[0], dim).astype(np.float64)
    top_scores = to_padded_matrix(sample[1], k)
    thresholds = top_scores + 1e-12 * np.abs(top_scores).max(axis=1, keepdims=True)

    def count_higher_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        num_higher = np.zeros(top_scores.shape, np.int64)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                scores = (
                    queries
                    @ to_padded_matrix(
                        batch["embedding"].slice(start, BLOCK_ROWS), dim
                    ).T
                )
                num_higher += np.column_stack(
                    [(scores > column[:, None]).sum(axis=1) for column in thresholds.T]
                )
        yield pa.record_batch(
            {"answer": np.arange(num_higher.size), "better": num_higher.ravel()}
        )

    counts = points.nodes.select("embedding").mapInArrow(
        count_higher_scores, "answer long, better long"
    )
    return (
        counts.groupBy("answer")
        .agg(F.sum("better").alias("better"))
        .where(col("better") < k)
        .count()
        / top_scores.size
    )


def _rerank(points: Points, searches: DataFrame, k: int) -> DataFrame:
    """Map the top nodes to rows and rerank by exact score. Only the smallest ids of duplicate vectors can qualify."""
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    eligible_rows = (
        points.rows.distinct()
        .withColumn("copy", duplicate_rank)
        .where(col("copy") <= k + 1)
    )
    top_nodes = explode(F.slice("beam", 1, 2 * (k + 1))).alias("node")
    neighbours = searches.select(
        "query_id", col("embedding").alias("query"), top_nodes
    ).join(points.nodes, "node")

    products = zip_with(
        "query", "embedding", lambda x, y: x.cast("double") * y.cast("double")
    )
    score = aggregate(products, lit(0.0), lambda acc, x: acc + zeroifnull(x))
    scored = neighbours.select("query_id", "embedding", score.alias("score"))
    candidates = scored.join(eligible_rows, "embedding").where(
        col("vec_id") != col("query_id")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
