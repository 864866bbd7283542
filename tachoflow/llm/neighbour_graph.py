"""Build an approximate k-NN graph with NN-descent (Dong, Charikar and Li, 2011), using inner product similarity.

A neighbour of a neighbour is likely to be a neighbour too. A node's neighbourhood holds its forward and reverse
neighbours, and is initialized randomly. Each pass joins the neighbourhoods with their members' vectors, scores
the pairs within each one (the local join), and keeps every node's top candidates. A vector is therefore shuffled
at most once per neighbourhood it belongs to, rather than once per pair. Neighbourhoods, vectors and neighbour
lists are stored and shuffled as packed messages, one row per block of nodes. Nothing is broadcast or collected.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_union,
    coalesce,
    col,
    exists,
    forall,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import FloatType

from tachoflow.llm.arrays import sizes_to_offsets, to_list_array, is_run_start
from tachoflow.llm.blocks import cogroup_blocks
from tachoflow.llm.numbering import add_row_numbers
from tachoflow.llm.parcels import (
    SMALL_ARROW_BATCH_CONF,
    Messages,
    build_lookup_requests,
    get_block_id,
    pack_messages,
    message_schema,
    build_shards,
    unpack_column,
)
from tachoflow.llm.scratch import scratch_space
from tachoflow.session import materialize, scoped_settings

DEGREE = 32
MAX_PASSES = 10
# NN-descent stops when a pass replaces no more than this fraction of all neighbours.
CONVERGENCE_THRESHOLD = 0.1
# Links to random nodes, which let a search escape a cluster that has no outgoing edges.
LONG_RANGE_LINKS = 2

# Per-task limits on the number of neighbourhoods or queries, and on the total vector components they need.
BLOCK_ROWS = 4096
BLOCK_COMPONENTS = 1 << 24
NEIGHBOURHOODS_PER_BATCH = 16

EDGE_COLUMNS = "node", "neighbour", "score", "fresh"
EDGES_SCHEMA = message_schema(*EDGE_COLUMNS)
# Read small batches, because each stored row holds an entire block.
SMALL_PARQUET_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "8"}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Points:
    """The distinct vectors of a table.

    Attributes:
        rows: `vec_id` and `embedding` of all valid rows.
        nodes: each distinct `embedding` with its zero-based `node` ID, assigned in order of its smallest `vec_id`.
        count: the number of nodes.
        width: the maximum vector length; shorter vectors are treated as zero-padded.
    """

    rows: DataFrame
    nodes: DataFrame
    count: int
    width: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "Points":
        """Deduplicate the vectors and assign a node ID to each distinct one."""
        valid_df = filter_valid_vectors(vectors)
        distinct_df = materialize(
            valid_df.groupBy("embedding").agg(F.min("vec_id").alias("least_id"))
        )
        numbered_df, node_count = add_row_numbers(
            distinct_df, col("least_id"), col("embedding")
        )
        nodes = materialize(
            numbered_df.select(col("number").alias("node"), "embedding")
        )
        return cls(
            valid_df,
            nodes,
            node_count,
            nodes.agg(F.max(size("embedding"))).first()[0] or 1,
        )

    @property
    def node_kind(self) -> np.dtype:
        """The dtype of a node ID in a message."""
        return np.dtype(np.int32 if self.count < 1 << 31 else np.int64)

    @property
    def vector_kind(self) -> np.dtype:
        """The dtype of a vector in a message, preserving the input precision."""
        is_float32 = self.nodes.schema["embedding"].dataType.elementType == FloatType()
        return np.dtype((np.float32 if is_float32 else np.float64, (self.width,)))

    def random_nodes(self, seed: Column, sample_size: int) -> Column:
        """Sample distinct nodes deterministically, one per equal-sized ID range, or all nodes if there are too few."""
        stratum_count = min(sample_size, self.count)
        stride = self.count // max(stratum_count, 1)

        def sample_stratum(_zero: Column, index: Column) -> Column:
            offset = pmod(xxhash64(seed), lit(self.count))
            return (
                offset
                + index.cast("long") * stride
                + pmod(xxhash64(seed, index), lit(stride))
            ) % self.count

        return transform(array_repeat(lit(0), stratum_count), sample_stratum)

    def block_count(self, row_count: int, vectors_per_row: int) -> int:
        """Return the number of blocks needed to keep all cores busy and fit each block's vectors in one task."""
        max_vectors = BLOCK_COMPONENTS // self.width
        block_size = (
            BLOCK_ROWS
            if self.count <= max_vectors
            else min(max(max_vectors // vectors_per_row, 1), BLOCK_ROWS)
        )
        return max(
            2 * self.nodes.sparkSession.sparkContext.defaultParallelism,
            -(-row_count // block_size),
        )


@dataclass(frozen=True)
class NeighbourGraph:
    """The points and their adjacency lists. Each `node` has `links` to itself, its neighbourhood and random nodes."""

    points: Points
    links: DataFrame
    max_links: int


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding`, dropping rows with a null ID or a null, all-zero or non-finite vector."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.select(col("vec_id").cast("long"), "embedding").where(is_valid)


def build_graph(
    vectors: DataFrame, degree: int = DEGREE, max_passes: int = MAX_PASSES
) -> NeighbourGraph:
    """Link every valid vector to its `degree` approximate nearest neighbours and to its reverse neighbours."""
    spark = vectors.sparkSession
    points = Points.of(vectors)
    node = col("node")
    neighbourhood_size = 2 * degree + 1
    block_count = points.block_count(points.count, neighbourhood_size)
    descent = _NNDescent(degree, block_count, points.node_kind, points.vector_kind)
    members = array_union(
        array(node), points.random_nodes(node, neighbourhood_size - 1)
    ).alias("members")

    with scratch_space(spark, "neighbour-graph") as scratch, scoped_settings(
        spark, SMALL_ARROW_BATCH_CONF | SMALL_PARQUET_BATCH_CONF
    ):
        vector_shards = scratch.store(
            build_shards(points.nodes, "embedding", points.vector_kind, block_count)
        )
        neighbourhoods = build_shards(
            points.nodes.select(node, members),
            "members",
            descent.circle_kind,
            block_count,
            -1,
        )
        neighbourhoods = scratch.store(neighbourhoods).withColumn(
            "newcomers", col("members")
        )
        edges = vector_shards.select(
            "block", *(lit("").cast("binary").alias(name) for name in EDGE_COLUMNS)
        )
        for pass_index in range(max_passes):
            edges = scratch.store(
                descent.better_lists(vector_shards, neighbourhoods, edges)
            )
            neighbourhoods = scratch.store(descent.circles(edges))
            replaced_count = edges.agg(zeroifnull(F.sum("replaced"))).first()[0]
            log.info(
                "pass %d replaced %d neighbours of %d nodes",
                pass_index,
                replaced_count,
                points.count,
            )
            if replaced_count <= CONVERGENCE_THRESHOLD * degree * points.count:
                break
        neighbourhoods = neighbourhoods.select("members").mapInArrow(
            descent.circle_rows, "node long, members array<long>"
        )
        local_links = coalesce("members", array(node))
        links = array_union(
            local_links, points.random_nodes(node, LONG_RANGE_LINKS)
        ).alias("links")
        links_df = materialize(
            points.nodes.join(neighbourhoods, "node", "left").select(node, links)
        )
    return NeighbourGraph(points, links_df, neighbourhood_size + LONG_RANGE_LINKS)


@dataclass(frozen=True)
class _NNDescent:
    """The steps of one pass. Vectors, neighbour lists and neighbourhoods are partitioned by `node % block_count`."""

    degree: int
    block_count: int
    node_kind: np.dtype
    vector_kind: np.dtype

    @property
    def circle_kind(self) -> np.dtype:
        """The dtype of a neighbourhood: the node itself comes first, and empty slots hold -1."""
        return np.dtype((self.node_kind, (2 * self.degree + 1,)))

    def better_lists(
        self, vector_shards: DataFrame, neighbourhoods: DataFrame, edges: DataFrame
    ) -> DataFrame:
        """Run the local join and return the updated neighbour lists, with the number of entries `replaced`."""
        block_count = self.block_count
        member_schema = message_schema("node", "embedding", "to_beat")
        requests = neighbourhoods.select("block", "members").mapInArrow(
            self._ask, message_schema("node", "asker")
        )
        state = vector_shards.unionByName(
            edges.select("block", "node", "score"), allowMissingColumns=True
        )
        members = cogroup_blocks(
            requests, state, block_count, self._supply, member_schema
        )
        candidates = cogroup_blocks(
            neighbourhoods, members, block_count, self._meet, EDGES_SCHEMA
        )
        return cogroup_blocks(
            edges,
            candidates,
            block_count,
            self._merge,
            f"{EDGES_SCHEMA}, replaced long",
        )

    def circles(self, edges: DataFrame) -> DataFrame:
        """Build each node's neighbourhood.

        `members` holds the node, its neighbours and its nearest reverse neighbours. `newcomers` holds the members
        whose edges were added in the last pass.
        """
        reverse_edges = edges.mapInArrow(self._reverse, EDGES_SCHEMA)
        return cogroup_blocks(
            edges,
            reverse_edges,
            self.block_count,
            self._seat,
            message_schema("members", "newcomers"),
        )

    def circle_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Unpack neighbourhood messages into one row per node."""
        for batch in batches:
            member_ids = unpack_column(batch, "members", self.circle_kind).astype(
                np.int64
            )
            members = to_list_array(
                member_ids[member_ids >= 0],
                sizes_to_offsets((member_ids >= 0).sum(axis=1)),
            )
            yield pa.record_batch({"node": member_ids[:, 0], "members": members})

    def _edges(self, messages: Messages) -> list[np.ndarray]:
        dtypes = self.node_kind, self.node_kind, np.float64, bool
        return [
            unpack_column(messages, name, dtype)
            for name, dtype in zip(EDGE_COLUMNS, dtypes, strict=True)
        ]

    def _send(
        self,
        nodes: np.ndarray,
        neighbours: np.ndarray,
        scores: np.ndarray,
        is_new: np.ndarray,
    ) -> pa.Table:
        return pack_messages(
            nodes % self.block_count,
            node=nodes,
            neighbour=neighbours,
            score=scores,
            fresh=is_new,
        )

    def _ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for message in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            members = unpack_column(message, "members", self.circle_kind)
            yield from build_lookup_requests(
                members, get_block_id(message), self.block_count
            ).to_batches()

    def _supply(self, requests: pa.Table, state: pa.Table) -> pa.Table:
        """Respond with each requested node's vector and, if its neighbour list is full, the list's lowest score."""
        nodes = unpack_column(requests, "node", self.node_kind)
        vectors = unpack_column(state, "embedding", self.vector_kind)
        source_indices = (
            unpack_column(state, "node", self.node_kind) // self.block_count
        )
        thresholds = np.full(len(vectors), np.nan)
        is_last = _ranks_within_runs(source_indices) == self.degree - 1
        thresholds[source_indices[is_last]] = unpack_column(state, "score", np.float64)[
            is_last
        ]
        indices = nodes // self.block_count
        return pack_messages(
            unpack_column(requests, "asker", np.int32),
            node=nodes,
            embedding=vectors[indices],
            to_beat=thresholds[indices],
        )

    def _meet(self, neighbourhoods: pa.Table, members: pa.Table) -> pa.Table:
        """Score each neighbourhood's pairs that include a new member, and emit those that improve a neighbour list."""
        nodes = unpack_column(members, "node", self.node_kind)
        vectors = unpack_column(members, "embedding", self.vector_kind)
        member_ids = unpack_column(neighbourhoods, "members", self.circle_kind)
        indices = (
            pd.Index(nodes)
            .get_indexer(member_ids.ravel())
            .reshape(member_ids.shape)
            .astype(np.int32)
        )
        is_new = unpack_column(neighbourhoods, "newcomers", self.circle_kind) >= 0
        thresholds = unpack_column(members, "to_beat", np.float64)
        batches = (
            slice(start, start + NEIGHBOURHOODS_PER_BATCH)
            for start in range(0, len(indices), NEIGHBOURHOODS_PER_BATCH)
        )
        candidates = (
            _generate_candidates(
                indices[batch], is_new[batch], vectors, thresholds, self.degree
            )
            for batch in batches
        )
        sources, targets, scores = map(np.concatenate, zip(*candidates, strict=True))
        top_k = _prune_to_top_k(sources, targets, scores, self.degree)
        return self._send(
            nodes[sources[top_k]],
            nodes[targets[top_k]],
            scores[top_k],
            np.ones(len(top_k), bool),
        )

    def _merge(self, edges: pa.Table, candidates: pa.Table) -> pa.Table:
        existing = self._edges(edges)
        nodes, neighbours, scores, _ = map(
            np.concatenate, zip(existing, self._edges(candidates), strict=True)
        )
        top_k = _top_k_indices(
            nodes // self.block_count, neighbours, scores, self.degree
        )
        is_new = top_k >= len(existing[0])
        merged = self._send(nodes[top_k], neighbours[top_k], scores[top_k], is_new)
        return merged.append_column(
            "replaced", pa.array(np.full(len(merged), is_new.sum()))
        )

    def _reverse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, targets, scores, is_new = self._edges(batch)
            top_k = _prune_to_top_k(
                pd.factorize(targets)[0], sources, scores, 2 * self.degree
            )
            yield from self._send(
                targets[top_k], sources[top_k], scores[top_k], is_new[top_k]
            ).to_batches()

    def _seat(self, edges: pa.Table, reverse_edges: pa.Table) -> pa.Table:
        forward = self._edges(edges)
        nodes, neighbours, scores, is_new = map(
            np.concatenate, zip(forward, self._edges(reverse_edges), strict=True)
        )
        scores[: len(forward[0])] = np.inf
        rows, unique_nodes = pd.factorize(nodes)
        top_k = _top_k_indices(rows, neighbours, scores, 2 * self.degree)
        pair_keys = _pair_keys(rows, neighbours)
        members, new_members = np.full(
            (2, len(unique_nodes), *self.circle_kind.shape), -1, self.node_kind
        )
        slots = rows[top_k], 1 + _ranks_within_runs(rows[top_k])
        members[:, 0], members[slots] = unique_nodes, neighbours[top_k]
        new_members[slots] = np.where(
            pd.Index(pair_keys[top_k]).isin(pair_keys[is_new]), neighbours[top_k], -1
        )
        return pack_messages(
            unique_nodes % self.block_count, members=members, newcomers=new_members
        )


def _generate_candidates(
    indices: np.ndarray,
    is_new: np.ndarray,
    vectors: np.ndarray,
    thresholds: np.ndarray,
    degree: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate edges as (sources, targets, scores) for a batch of neighbourhoods.

    Members are identified by their indices into `vectors` and `thresholds`.
    """
    is_member = indices >= 0
    member_vectors = vectors.take(indices, axis=0).astype(np.float64)
    cutoffs = thresholds[indices]
    is_pair = (
        is_member[:, :, None]
        & is_member[:, None, :]
        & ~np.eye(indices.shape[1], dtype=bool)
    )
    is_new_pair = is_pair & (is_new[:, :, None] | is_new[:, None, :])
    scores = member_vectors @ member_vectors.transpose(0, 2, 1)
    if (has_capacity := np.isnan(cutoffs) & is_member).any():
        # A member whose neighbour list is not full has no threshold yet, so take its top few in the neighbourhood.
        limit = degree // 8 + 1
        masked_scores = np.where(
            is_new_pair[has_capacity], scores[has_capacity], -np.inf
        )
        cutoffs[has_capacity] = np.partition(masked_scores, -limit - 1)[:, -limit - 1]
    selected = np.flatnonzero(is_new_pair & (scores > cutoffs[:, :, None]))
    neighbourhood, source_slot, target_slot = np.unravel_index(selected, scores.shape)
    return (
        indices[neighbourhood, source_slot],
        indices[neighbourhood, target_slot],
        scores.ravel()[selected],
    )


def _pair_keys(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return sources.astype(np.int64) * (int(targets.max(initial=0)) + 1) + targets


def _ranks_within_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * is_run_start(values))


def _top_k_indices(
    sources: np.ndarray, targets: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each source's top `k` edges, ordered by source and then by descending score.

    Edges are deduplicated, keeping the first occurrence.
    """
    indices = np.flatnonzero(
        ~pd.Series(_pair_keys(sources, targets), copy=False).duplicated()
    )
    indices = indices[np.argsort(-scores[indices])]
    # Sorting source and position packed into one integer equals a stable sort by source, and is several times faster.
    indices = indices[
        np.sort(sources[indices].astype(np.int64) << 32 | np.arange(len(indices)))
        & 0xFFFFFFFF
    ]
    return indices[_ranks_within_runs(sources[indices]) < k]


def _prune_to_top_k(
    sources: np.ndarray, targets: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the edges to shuffle: all of a source's edges, or its top `k` if it has more."""
    exceeds_k = np.bincount(sources)[sources] > k
    to_rank = np.flatnonzero(exceeds_k)
    return np.r_[
        np.flatnonzero(~exceeds_k),
        to_rank[_top_k_indices(sources[to_rank], targets[to_rank], scores[to_rank], k)],
    ]
