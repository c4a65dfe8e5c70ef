"""Bin packing within a single task: best-fit decreasing and a lower bound on the optimal bin count."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

# Number of staircase dual-feasible functions to evaluate. Higher orders barely differ from the plain volume bound.
_N_DUAL_FEASIBLE_FUNCTIONS = 20


class OpenBins:
    """Open bins indexed by free space, with a segment tree that finds the best fit in O(log capacity).

    Leaf i stores i if any bin has exactly that much free space; each internal node stores the max of its children.
    Based on Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024).
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `length` and return its id and free space, or None if no bin fits."""
        tree, node = self._tree, 1
        if tree[node] < length:
            return None
        while node < self._first_leaf:
            node = 2 * node + (tree[2 * node] < length)
        free_space = tree[node]
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set_leaf(free_space, 0)
        return bin_id, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        tree = self._tree
        node = self._first_leaf + free_space
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin id and its offset within that bin.

    Lengths must be between 1 and `capacity`. Items of equal length are packed in input order.
    """
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_bins, n_bins = OpenBins(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for item_index, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(length) or (n_bins, capacity)
        n_bins += bin_id == n_bins
        bin_ids[item_index], offsets[item_index] = bin_id, capacity - free_space
        if free_space > length:
            open_bins.add(bin_id, free_space - length)
    return bin_ids, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function rescales item sizes so that every feasible bin stays feasible, which makes the rescaled
    volume a lower bound. This takes the max over all threshold functions, alone and followed by a staircase function.
    See Fekete and Schepers, "New classes of fast lower bounds for bin packing problems" (Math. Program., 2001).
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    steps = np.arange(1, _N_DUAL_FEASIBLE_FUNCTIONS + 1)[:, None]
    quotients, remainders = np.divmod(sizes * (steps + 1), capacity)
    scaled_sizes = np.vstack(
        [sizes, np.where(remainders == 0, sizes * steps, quotients * capacity)]
    )
    cumulative_volumes = np.cumsum(scaled_sizes * counts, axis=1)

    # Items smaller than the threshold are ignored; items larger than capacity - threshold count as a full bin.
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    medium_item_volumes = (
        cumulative_volumes[:, capacity - thresholds]
        - cumulative_volumes[:, thresholds - 1]
    )
    n_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    return int((n_large_items - (-medium_item_volumes // scaled_sizes[:, -1:])).max())
