"""Near-neighbour search over 64-bit fingerprints, using a table of distances to pivot fingerprints.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference of their
distances to any pivot. Based on Micó, Oncina and Vidal, "A new version of the nearest-neighbour
approximating and eliminating search algorithm" (Pattern Recognition Letters, 1994).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Rows of a Hadamard matrix. Any two differ in half their bits, so no pivot is redundant.
PIVOTS = np.array(
    [
        sum(((row & bit).bit_count() & 1) << bit for bit in range(64))
        for row in range(63, 31, -1)
    ],
    np.uint64,
)

# The first pivots prune whole tiles of the table; the rest are applied only to the few remaining pairs.
_TILE_ROWS, _TILE_PIVOTS = 128, 8


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each pivot (row) to each fingerprint (column)."""
    return np.bitwise_count(PIVOTS[:, None] ^ fingerprints).astype(np.int8)


def find_close_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the unique index pairs of fingerprints within Hamming distance `max_distance`, in bounded batches."""
    for left, right in find_candidate_pairs(
        compute_pivot_distances(fingerprints), max_distance
    ):
        is_close = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_close], right[is_close]


def find_candidate_pairs(
    table: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of columns whose Chebyshev distance is at most `max_distance`."""
    order = np.argsort(table[0], kind="stable")
    table = np.ascontiguousarray(table[:, order])
    ends = np.searchsorted(
        table[0], table[0].astype(np.int64) + max_distance, side="right"
    )
    for start in range(0, len(order), _TILE_ROWS):
        stop = min(start + _TILE_ROWS, len(order))
        max_diff = np.zeros((stop - start, ends[stop - 1] - start), np.int8)
        for distances in table[:_TILE_PIVOTS]:
            np.maximum(
                max_diff,
                np.abs(distances[start:stop, None] - distances[start : ends[stop - 1]]),
                out=max_diff,
            )
        left, right = np.divmod(
            np.flatnonzero(max_diff <= max_distance), max_diff.shape[1]
        )
        left, right = left[left < right] + start, right[left < right] + start
        is_candidate = (
            np.abs(table[:, left] - table[:, right]).max(axis=0) <= max_distance
        )
        yield order[left[is_candidate]], order[right[is_candidate]]


def label_connected_components(
    fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component, using close pairs as edges."""
    roots = np.arange(len(fingerprints))
    for left, right in find_close_pairs(fingerprints, max_distance):
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return roots
