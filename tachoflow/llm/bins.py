"""Bin packing within a single task: best-fit decreasing, and a lower bound for evaluating its result."""

from bisect import bisect_left, insort

import numpy as np

DUAL_FEASIBLE_FUNCTION_COUNT = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the fullest bin that fits it. Ties are broken by lowest item index.

    Returns:
        For each item, its bin ID (the index of the first item placed in that bin) and its offset in the bin.
    """
    num_items = len(lengths)
    bin_ids = np.empty(num_items, np.int64)
    offsets = np.empty(num_items, np.int64)
    # Sorted bins with spare capacity, each encoded as `remaining * num_items + bin_id`.
    open_bins: list[int] = []
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        index = bisect_left(open_bins, length * num_items)
        remaining, bin_id = (
            divmod(open_bins.pop(index), num_items)
            if index < len(open_bins)
            else (capacity, item)
        )
        bin_ids[item], offsets[item] = bin_id, capacity - remaining
        if remaining > length:
            insort(open_bins, (remaining - length) * num_items + bin_id)
    return bin_ids, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed by any packing.

    A dual-feasible function maps lengths so that items that fit in a bin still fit, so the total mapped length
    divided by the capacity is a lower bound. This takes the best of two families: rounding lengths within a
    threshold of zero or of the capacity, and the staircase functions of Fekete and Schepers (2001).
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    cumulative_counts = np.cumsum(counts)
    cumulative_volume = np.cumsum(counts * sizes)

    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    medium_volume = (
        cumulative_volume[capacity - thresholds] - cumulative_volume[thresholds - 1]
    )
    threshold_bounds = (
        len(lengths)
        - cumulative_counts[capacity - thresholds]
        - (-medium_volume // capacity)
    )

    steps = np.arange(1, DUAL_FEASIBLE_FUNCTION_COUNT + 1)
    quotient, remainder = np.divmod(np.outer(steps + 1, sizes), capacity)
    mapped_sizes = np.where(remainder == 0, np.outer(steps, sizes), quotient * capacity)
    staircase_bounds = -(-(mapped_sizes @ counts) // (steps * capacity))
    return int(max(threshold_bounds.max(), staircase_bounds.max()))
