"""Bin packing within a single task: best-fit decreasing, and lower bounds to check optimality."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_MAX_DUAL_FEASIBLE_STEPS = 20
_THRESHOLD_COUNT = 1024


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins and return each item's bin ID and its offset within that bin.

    A bin's ID is the index of its first item. Items are placed longest first, with ties in input
    order, each into the fullest bin that has enough free space.
    """
    bin_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    free_spaces: list[int] = []
    bins_by_free_space = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_index = bisect_left(free_spaces, length)
        if best_fit_index == len(free_spaces):
            free_space, bin_ids[item] = capacity, item
        else:
            free_space = free_spaces[best_fit_index]
            bin_ids[item] = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        offsets[item] = capacity - free_space
        if remaining := free_space - length:
            if not bins_by_free_space[remaining]:
                insort(free_spaces, remaining)
            bins_by_free_space[remaining].append(bin_ids[item])
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def lower_bound(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bins needed to pack `counts` items of each of the `lengths`.

    A dual-feasible function rescales items so that any set that fits in a bin still fits, which
    makes the rescaled total a valid bound too. This tries the two families of Fekete and Schepers
    (2001) and their compositions: rounding down with a step function, and ignoring items below a
    threshold while counting those that leave less free space than the threshold as a full bin.
    """
    order = np.argsort(lengths)
    lengths, counts = lengths[order].astype(np.int64), counts[order].astype(np.int64)
    thresholds = np.arange(
        0, (capacity + 1) // 2 + 1, max(1, capacity // (2 * _THRESHOLD_COUNT))
    )
    small_end = np.searchsorted(lengths, thresholds)
    large_start = np.maximum(
        small_end, np.searchsorted(lengths, capacity - thresholds, "right")
    )
    full_bins = counts.sum() - np.append(0, np.cumsum(counts))[large_start]

    def compute_bound(sizes: np.ndarray, bin_size: int) -> int:
        prefix_sum = np.append(0, np.cumsum(sizes * counts))
        return int(
            (
                full_bins
                - (prefix_sum[small_end] - prefix_sum[large_start]) // bin_size
            ).max()
        )

    bounds = [compute_bound(lengths, capacity)]
    for n_steps in range(1, _MAX_DUAL_FEASIBLE_STEPS + 1):
        step, remainder = np.divmod(lengths * (n_steps + 1), capacity)
        bounds.append(
            compute_bound(step * (n_steps + (remainder > 0)), n_steps * (n_steps + 1))
        )
    return max(bounds)
