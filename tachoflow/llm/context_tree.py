"""Context-tree weighting (CTW) over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, with a separate tree for every prefix of preceding bits.
A node at depth d counts the zeros and ones seen after d bytes of context. It mixes its Krichevsky-Trofimov (KT)
estimate with that of its children, weighted by the likelihood each assigns to those counts.

An n-gram (`gram`) packs a byte and its context into one integer: the byte in the high bits, followed by the
context from most to least recent. A node key packs the bit prefix above the context in the same way, so
shifting it right by eight bits gives the parent key.

Spark groups the n-grams by their two most recent context bytes, and tasks compute the weights of those subtrees.
Only the top two levels, which have at most 255 * 257 nodes regardless of corpus size, are held on the driver.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from tachoflow.llm.blocks import group_by_block, with_block

SUBTREE_DEPTH = 2
MAX_DEPTH = 6
# Subtrees are processed in blocks (forests) of roughly this many n-grams.
GRAMS_PER_FOREST = 250_000


@dataclass(frozen=True)
class Level:
    """The context-tree nodes at a single depth.

    Attributes:
        keys: Sorted node keys.
        counts: Number of zeros and ones observed at each node.
        log_weighted: Natural log of each node's weighted probability of its observed bits.
        own_share: Posterior weight of each node's own KT estimate relative to that of its children.
    """

    keys: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def gather(
        cls,
        keys: np.ndarray,
        counts: np.ndarray,
        child_log_probs: np.ndarray | None = None,
    ) -> "Level":
        """Aggregate rows by key into a level. Rows are child nodes, or leaf counts if `child_log_probs` is None."""
        keys, node_idx = np.unique(keys, return_inverse=True)
        zeros, ones = (np.bincount(node_idx, counts[:, bit]) for bit in (0, 1))
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        log_children = (
            log_kt
            if child_log_probs is None
            else np.bincount(node_idx, child_log_probs)
        )
        log_total = np.logaddexp(log_kt, log_children)
        kt_weight = (
            np.ones(len(keys))
            if child_log_probs is None
            else np.exp(log_kt - log_total)
        )
        return cls(
            keys, np.column_stack([zeros, ones]), log_total - math.log(2), kt_weight
        )

    def parents(self) -> "Level":
        """Aggregate these nodes into their parent level."""
        return Level.gather(self.keys >> 8, self.counts, self.log_weighted)

    def mix(
        self, keys: np.ndarray, bits: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return each bit's probability by mixing its node's KT estimate with the child's probability."""
        node_idx = np.searchsorted(self.keys, keys)
        kt_estimate = (self.counts[node_idx, bits] + 0.5) / (
            self.counts[node_idx, 0] + self.counts[node_idx, 1] + 1
        )
        return (
            self.own_share[node_idx] * kt_estimate
            + (1 - self.own_share[node_idx]) * child_prob
        )


def compute_code_lengths(ngrams: DataFrame, depth: int) -> DataFrame:
    """Compute `code_bits`, the code length -log2 P(byte | context), for each n-gram.

    Args:
        ngrams: One row per `gram`, with its `count` in the training texts (0 if it only needs to be scored).
            This DataFrame is scanned more than once.
        depth: Number of context bytes in each n-gram.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH}")
    subtree_key = shiftright("gram", 8 * (depth - SUBTREE_DEPTH)) % (
        1 << 8 * SUBTREE_DEPTH
    )
    num_blocks = max(
        ngrams.sparkSession.sparkContext.defaultParallelism,
        ngrams.count() // GRAMS_PER_FOREST,
    )
    blocks = group_by_block(with_block(ngrams, num_blocks, subtree_key), num_blocks)

    def summarize_subtrees(table: pa.Table) -> pa.Table:
        roots = [_subtree_levels(table, bit_pos, depth)[-1] for bit_pos in range(8)]
        zeros, ones = np.concatenate([level.counts for level in roots]).T
        keys = np.concatenate([level.keys for level in roots])
        log_weighted = np.concatenate([level.log_weighted for level in roots])
        return pa.table(
            {
                "parent": keys >> 8,
                "zeros": zeros,
                "ones": ones,
                "log_weighted": log_weighted,
            }
        )

    summaries = blocks.applyInArrow(
        summarize_subtrees,
        "parent long, zeros double, ones double, log_weighted double",
    )
    totals = summaries.groupBy("parent").sum("zeros", "ones", "log_weighted").toArrow()
    parent_keys, *parent_counts, child_log_probs = (
        column.to_numpy() for column in totals.columns
    )
    first_level = Level.gather(
        parent_keys, np.column_stack(parent_counts), child_log_probs
    )
    top_levels = [first_level, first_level.parents()]

    def predict(table: pa.Table) -> pa.Table:
        code_bits = np.zeros(table.num_rows)
        for bit_pos in range(8):
            keys, bits = _leaf_keys_and_bits(table["gram"].to_numpy(), bit_pos, depth)
            probability = 0.0
            for height, level in enumerate(
                _subtree_levels(table, bit_pos, depth) + top_levels
            ):
                probability = level.mix(keys >> 8 * height, bits, probability)
            code_bits -= np.log2(probability)
        return pa.table({"gram": table["gram"], "code_bits": code_bits})

    return blocks.applyInArrow(predict, "gram long, code_bits double")


def _leaf_keys_and_bits(
    ngrams: np.ndarray, bit_pos: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf key and bit value for position `bit_pos` of each n-gram's byte."""
    byte_with_sentinel = ngrams >> 8 * depth | 0x100
    context = ngrams & (1 << 8 * depth) - 1
    return (
        byte_with_sentinel >> 8 - bit_pos << 8 * depth | context,
        byte_with_sentinel >> 7 - bit_pos & 1,
    )


def _subtree_levels(ngrams: pa.Table, bit_pos: int, depth: int) -> list[Level]:
    """Build the levels for one bit position, from the leaves up to the subtree roots."""
    keys, bits = _leaf_keys_and_bits(ngrams["gram"].to_numpy(), bit_pos, depth)
    counts = ngrams["count"].to_numpy()
    levels = [Level.gather(keys, np.column_stack([counts * (1 - bits), counts * bits]))]
    for _ in range(depth - SUBTREE_DEPTH):
        levels.append(levels[-1].parents())
    return levels


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[inverse]
