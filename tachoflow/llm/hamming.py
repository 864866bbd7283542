"""Link 64-bit fingerprints within a Hamming radius using a meet-in-the-middle search.

Two fingerprints are within the radius only if their Hamming balls of half that radius (rounded up) share a
variant. Each fingerprint is expanded to all of its variants (2,081 for a radius of 4) and matched on them.

The shuffle key is the bucket, given by a variant's low bits. One row represents all variants of a fingerprint
in one bucket, and they are only enumerated after the shuffle. Near duplicates cause skew, so oversized buckets
are split on additional bits until they fit. At 64 bits a bucket is a single variant, so its row count is
bounded by the size of one Hamming ball.
"""

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, explode, get, lit

from tachoflow.llm.arrays import is_run_start
from tachoflow.llm.numbering import long_array
from tachoflow.llm.scratch import ScratchDir
from tachoflow.operators.skew import skew_aware_join
from tachoflow.operators.zones import find_component_roots

BITS = 64
VARIANTS_PER_BUCKET = 4_000_000
BITS_PER_SPLIT = 8


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    scratch: ScratchDir,
    bucket_variants: int = VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Return edges from a `node` to a smaller `root` that link near-duplicate fingerprints.

    The edges form the same connected components as the graph of all pairs within `radius`.

    Args:
        fingerprints: a materialized table of distinct `fingerprint` values.
        bucket_variants: the maximum number of variants a task holds in memory at once.
    """
    half_radius = (radius + 1) // 2
    variant_count = fingerprints.count() * _hamming_ball_size(BITS, half_radius)
    prev_bits, bits = 0, min((4 * variant_count // bucket_variants).bit_length(), BITS)
    pending = fingerprints.withColumn("bucket", lit(0).cast("long"))
    edges = None

    while True:
        rows = _split_buckets(pending, prev_bits, bits, half_radius)
        ball_sizes = long_array(
            [
                _hamming_ball_size(BITS - bits, half_radius - flips)
                for flips in range(half_radius + 1)
            ]
        )
        bucket_sizes = rows.groupBy("bucket").agg(
            F.sum(get(ball_sizes, _count_flipped_bits(bits))).alias("variants")
        )
        oversized = scratch.store(
            bucket_sizes.where((col("variants") > bucket_variants) & lit(bits < BITS))
        )
        rows = skew_aware_join(rows, oversized, ["bucket"])
        new_edges = _link_buckets(
            rows.where(col("variants").isNull()).drop("variants"), bits, radius
        )
        edges = new_edges if edges is None else edges.unionByName(new_edges)
        if oversized.isEmpty():
            return edges
        pending = scratch.store(
            rows.where(col("variants").isNotNull()).drop("variants")
        )
        prev_bits, bits = bits, min(bits + BITS_PER_SPLIT, BITS)


def _hamming_ball_size(bits: int, max_flips: int) -> int:
    return sum(comb(bits, flips) for flips in range(max_flips + 1))


def _to_signed(pattern: int) -> int:
    return pattern - (pattern >> BITS - 1 << BITS)


def _low_bit_mask(count: int) -> int:
    return _to_signed((1 << count) - 1)


def _hamming_ball_masks(first_bit: int, end_bit: int, max_flips: int) -> list[int]:
    """Return all masks with at most `max_flips` bits set in the range [first_bit, end_bit)."""
    bits = [1 << bit for bit in range(first_bit, end_bit)]
    return [
        _to_signed(sum(subset))
        for flips in range(max_flips + 1)
        for subset in combinations(bits, flips)
    ]


def _count_flipped_bits(bits: int) -> Column:
    """Return the Hamming distance between a row's bucket and the low `bits` bits of its fingerprint."""
    return bit_count(
        col("fingerprint").bitwiseAND(_low_bit_mask(bits)).bitwiseXOR(col("bucket"))
    )


def _split_buckets(
    rows: DataFrame, prev_bits: int, bits: int, max_flips: int
) -> DataFrame:
    """Widen the bucket key from `prev_bits` to `bits`, emitting one row per bucket a fingerprint has variants in."""
    masks = array(
        *[
            long_array(_hamming_ball_masks(prev_bits, bits, max_flips - flips))
            for flips in range(max_flips + 1)
        ]
    )
    added_bits = col("fingerprint").bitwiseAND(
        _low_bit_mask(bits) & ~_low_bit_mask(prev_bits)
    )
    exploded = rows.withColumn(
        "mask", explode(get(masks, _count_flipped_bits(prev_bits)))
    )
    return exploded.select(
        "fingerprint",
        col("bucket").bitwiseOR(added_bits.bitwiseXOR(col("mask"))).alias("bucket"),
    )


def _link_buckets(rows: DataFrame, bits: int, radius: int) -> DataFrame:
    half_radius = (radius + 1) // 2
    ball_masks = [
        np.array(_hamming_ball_masks(bits, BITS, half_radius - flips), np.int64)
        for flips in range(half_radius + 1)
    ]

    def link_bucket(bucket: pa.Table) -> pa.Table:
        fingerprints = np.sort(bucket["fingerprint"].to_numpy())
        centres = fingerprints & ~_low_bit_mask(bits) | bucket["bucket"][0].as_py()
        variants, source_idx = _shared_variants(
            centres, _hamming_distance(centres, fingerprints), ball_masks
        )

        # If two fingerprints that share a variant are within the radius, both are also within the radius of the
        # fingerprint nearest to that variant, so comparing against the nearest is sufficient.
        order = np.lexsort(
            (
                source_idx,
                _hamming_distance(variants, fingerprints[source_idx]),
                variants,
            )
        )
        source_idx = source_idx[order]
        is_group_start = is_run_start(variants[order])
        nearest_idx = source_idx[is_group_start][np.cumsum(is_group_start) - 1]
        left_idx, right_idx = np.divmod(
            pd.unique(nearest_idx * len(fingerprints) + source_idx), len(fingerprints)
        )
        within_radius = (
            _hamming_distance(fingerprints[left_idx], fingerprints[right_idx]) <= radius
        )

        roots = fingerprints[
            find_component_roots(
                left_idx[within_radius], right_idx[within_radius], len(fingerprints)
            )
        ]
        return pa.table(
            {
                "node": fingerprints[fingerprints != roots],
                "root": roots[fingerprints != roots],
            }
        )

    return rows.groupBy("bucket").applyInArrow(link_bucket, "node long, root long")


def _shared_variants(
    centres: np.ndarray, flips: np.ndarray, ball_masks: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate a bucket's variants and return each occurrence of a duplicate with its source fingerprint index."""
    groups = [
        np.flatnonzero(flips == flip_count) for flip_count in range(len(ball_masks))
    ]
    expanded = [
        centres[group, None] ^ masks
        for group, masks in zip(groups, ball_masks, strict=True)
    ]
    sorted_variants = np.concatenate(expanded, axis=None)
    sorted_variants.sort()
    duplicates = pd.Index(pd.unique(sorted_variants[~is_run_start(sorted_variants)]))
    match_indices = [
        np.flatnonzero(duplicates.get_indexer(variants.ravel()) >= 0)
        for variants in expanded
    ]
    return (
        np.concatenate(
            [
                variants.ravel()[idx]
                for variants, idx in zip(expanded, match_indices, strict=True)
            ]
        ),
        np.concatenate(
            [
                group[idx // len(masks)]
                for group, masks, idx in zip(
                    groups, ball_masks, match_indices, strict=True
                )
            ]
        ),
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
