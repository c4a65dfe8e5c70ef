"""A double-array trie over sequences of dense integer codes.

Based on Aoe, "An Efficient Digital Search Algorithm by Using a Double-Array Structure" (IEEE TSE, 1989). Each node
is identified by its array slot. Its child for a code is at BASE[node] + code, and exists only if CHECK at that slot
equals the node.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pitchlake.llm.ragged import lengths_to_offsets, positions_in_rows

ROOT = 0

# Sentinel for an unused slot in CHECK, and for a prefix that is not in the trie in lookup results.
ABSENT = -1

# The initial number of candidate slots per sibling group, and the number of siblings checked per batch.
_INITIAL_CANDIDATES = _SIBLINGS_AT_ONCE = 32


class DoubleArrayTrie(NamedTuple):
    base: np.ndarray
    check: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, lengths: np.ndarray) -> DoubleArrayTrie:
        """Build a trie from concatenated sequences. Sequences that share a prefix must be adjacent."""
        parents, labels = _build_edges(codes, lengths)
        slots = np.concatenate([[ROOT], _assign_slots(parents, labels)])
        base = np.zeros(slots.max() + 1, np.int64)
        check = np.full(slots.max() + 1, ABSENT)
        base[slots[parents]] = slots[1:] - labels
        check[slots[1:]] = slots[parents]
        return cls(base, check)

    def step(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding code, or `ABSENT` if there is none."""
        slots = self.base[nodes] + codes
        in_bounds = (nodes != ABSENT) & (slots > ROOT) & (slots < len(self.check))
        return np.where(
            in_bounds & (self.check[slots * in_bounds] == nodes), slots, ABSENT
        )

    def walk(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the node reached at each sequence element, traversing all sequences one level at a time."""
        nodes = np.empty(len(codes), np.int64)
        for depth, level in enumerate(iter_levels(positions_in_rows(lengths))):
            nodes[level] = self.step(
                nodes[level - 1] if depth else np.full(len(level), ROOT), codes[level]
            )
        return nodes

    def subtree_sums(self, values: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree. The root and unused slots must have depth 0."""
        sums = values.copy()
        for level in reversed(list(iter_levels(depths))[1:]):
            np.add.at(sums, self.check[level], sums[level])
        return sums


def iter_levels(depths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices at each depth, starting from depth 0."""
    order = np.argsort(depths, kind="stable")
    bounds = lengths_to_offsets(np.bincount(depths))
    return (order[start:end] for start, end in zip(bounds, bounds[1:]))


def _build_edges(
    codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent and code of nodes 1, 2, ... in level order.

    A sequence adds one node per element, starting at its first mismatch with the previous sequence.
    """
    positions = positions_in_rows(lengths)
    starts = np.repeat(lengths_to_offsets(lengths)[:-1], lengths)
    prev_lengths = np.repeat(np.concatenate([[0], lengths])[:-1], lengths)
    is_mismatch = (positions >= prev_lengths) | (
        codes != codes[np.arange(len(codes)) - prev_lengths]
    )
    cumulative_mismatches = lengths_to_offsets(is_mismatch)
    is_new = cumulative_mismatches[1:] > cumulative_mismatches[starts]

    level_order = np.argsort(positions, kind="stable")
    node_ids = np.empty(len(codes), np.int64)
    node_ids[level_order] = np.cumsum(is_new[level_order])
    new_indices = level_order[is_new[level_order]]
    return (
        np.where(positions[new_indices] > 0, node_ids[new_indices - 1], ROOT),
        codes[new_indices],
    )


def _assign_slots(parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Assign each node a slot, spacing siblings by their code differences. Nodes without siblings fill the gaps."""
    _, group_starts, sizes = np.unique(parents, return_index=True, return_counts=True)
    slots = np.empty(len(labels), np.int64)
    occupied = np.zeros(len(labels) + 1, bool)
    cursor = ROOT
    occupied[ROOT] = True
    for group in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
        siblings = slice(group_starts[group], group_starts[group] + sizes[group])
        offsets = labels[siblings] - labels[siblings].min()
        n_candidates = _INITIAL_CANDIDATES
        while True:
            if (required_size := cursor + n_candidates + offsets.max()) > len(occupied):
                occupied = np.pad(occupied, (0, required_size))
            if len(
                free_starts := _filter_free_starts(
                    occupied, np.arange(cursor, cursor + n_candidates), offsets
                )
            ):
                break
            cursor = cursor + n_candidates
            n_candidates = min(2 * n_candidates, 1 << 14)
        cursor = free_starts[0]
        slots[siblings] = cursor + offsets
        occupied[slots[siblings]] = True
    singletons = group_starts[sizes == 1]
    slots[singletons] = np.flatnonzero(~occupied)[: len(singletons)]
    return slots


def _filter_free_starts(
    occupied: np.ndarray, starts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    for batch_start in range(0, len(offsets), _SIBLINGS_AT_ONCE):
        starts = starts[
            ~occupied[
                starts[:, None] + offsets[batch_start : batch_start + _SIBLINGS_AT_ONCE]
            ].any(axis=1)
        ]
        if not len(starts):
            break
    return starts
