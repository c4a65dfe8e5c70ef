"""Blocked Bloom filters over a vocabulary, one per word length, and hashing of single-character edits.

Each block is 64 bits and a key sets a precomputed bit pattern in it, so a probe is a single read. Based on
Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (WEA 2007). Hashes are polynomial, so
an edit's hash is derived from the original word's hash without building the edited string.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchlake.llm.ragged import from_binary, lengths_to_offsets, positions_in_rows

BLOCK_BYTES = 8

# Odd multipliers with good bit mixing, and the inverse of the first modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_FINISH = np.uint64(0xBF58476D1CE4E5B9)
_BASE_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))

_PATTERN_BITS, _BITS_PER_KEY = 15, 7


class ShardLayout(NamedTuple):
    """Contiguous layout of the filters: the filter for `lengths[i]` occupies blocks `bounds[i]:bounds[i + 1]`."""

    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def sized(
        cls, word_counts: Mapping[int, int], bits_per_letter: float
    ) -> ShardLayout:
        """Size filters by character count, not word count: longer words have more edits that can be false positives."""
        lengths = np.array(sorted(word_counts), np.int64)
        bits = (
            lengths
            * np.array([word_counts[length] for length in lengths])
            * bits_per_letter
        )
        return cls(
            lengths,
            lengths_to_offsets(1 + (bits // (8 * BLOCK_BYTES)).astype(np.int64)),
        )

    def spans(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start block and block count of each length's filter. Lengths with no words have zero blocks."""
        start, end = (
            self.bounds[np.searchsorted(self.lengths, lengths, side)]
            for side in ("left", "right")
        )
        return start, (end - start).astype(np.uint64)

    def lengths_in(self, blocks: range) -> tuple[int, int]:
        """Return the minimum and maximum word lengths whose filters overlap `blocks`."""
        shortest, longest = self.lengths[
            np.searchsorted(self.bounds, [blocks[0], blocks[-1]], "right") - 1
        ]
        return int(shortest), int(longest)


class WordCodePoints:
    """The flattened code points of a batch of words, with the prefix sums needed to hash their edits."""

    def __init__(self, words: pa.Array):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        utf32_bytes = from_binary(words)[0].tobytes().decode().encode("utf-32-le")
        self.codes = np.frombuffer(utf32_bytes, np.uint32).astype(np.uint64)
        self.owners, self.positions = np.repeat(
            np.arange(len(words)), self.lengths
        ), positions_in_rows(self.lengths)
        self._powers = np.cumprod(np.full(self.lengths.max(), _BASE, np.uint64))[
            self.positions
        ]
        self._running = np.append(np.uint64(0), np.cumsum(self.codes * self._powers))
        self._offsets = lengths_to_offsets(self.lengths)
        self.hashes = np.diff(self._running[self._offsets])

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the character indices to delete, one per run of equal characters, and the resulting word hashes."""
        char_indices = np.flatnonzero(
            (self.positions == 0) | (self.codes != np.roll(self.codes, 1))
        )
        word_indices = self.owners[char_indices]
        prefix_hashes = (
            self._running[char_indices] - self._running[self._offsets[word_indices]]
        )
        suffix_hashes = (
            self._running[self._offsets[word_indices + 1]]
            - self._running[char_indices + 1]
        )
        return char_indices, prefix_hashes + suffix_hashes * _BASE_INVERSE

    def replacements(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (indices, partial hashes, powers) sorted by code point. Substituting c hashes to partial + c * power."""
        char_indices = np.argsort(self.codes, kind="stable")
        powers = self._powers[char_indices]
        return (
            char_indices,
            self.hashes[self.owners[char_indices]] - self.codes[char_indices] * powers,
            powers,
        )


class BloomFilters:
    """A slice of the filters' blocks, starting at `start_block`. Keys that map outside it are reported as absent."""

    def __init__(
        self,
        layout: ShardLayout,
        start_block: int = 0,
        blocks: np.ndarray | None = None,
    ):
        self._shards = layout
        self._first = start_block
        self._blocks = blocks
        bits = (
            _mix_hashes(
                np.arange(_BITS_PER_KEY << _PATTERN_BITS, dtype=np.uint64)
                * np.uint64(_BASE)
            )
            >> 58
        )
        self._patterns = np.bitwise_or.reduce(
            np.uint64(1) << bits.reshape(_BITS_PER_KEY, -1)
        )

    def entries(self, code_points: WordCodePoints) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's block index and the bit pattern it sets in that block."""
        return self._locate(
            code_points.hashes, *self._shards.spans(code_points.lengths)
        )

    def likely_edits(
        self, code_points: WordCodePoints, alphabet: str
    ) -> Iterator[tuple[np.ndarray, str]]:
        """Yield the character indices and replacement ("" for a deletion) of edits that may give a vocabulary word.

        Only deletions and substitutions with a higher code point from `alphabet` are probed. Every other edit is
        the inverse of one of these, so each pair of words at edit distance 1 is found once.
        """
        lengths = code_points.lengths[code_points.owners]
        delete_indices, hashes = code_points.deletions()
        yield delete_indices[
            self._holds(hashes, *self._shards.spans(lengths[delete_indices] - 1))
        ], ""

        replace_indices, partial_hashes, powers = code_points.replacements()
        codes, (starts, sizes) = code_points.codes[replace_indices], self._shards.spans(
            lengths[replace_indices]
        )
        for char in alphabet:
            code = np.uint64(ord(char))
            lower = slice(np.searchsorted(codes, code))
            yield replace_indices[lower][
                self._holds(
                    partial_hashes[lower] + code * powers[lower],
                    starts[lower],
                    sizes[lower],
                )
            ], char

    def _holds(
        self, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        block_indices, patterns = self._locate(hashes, starts - self._first, sizes)
        in_range = (
            (sizes > 0) & (block_indices >= 0) & (block_indices < len(self._blocks))
        )
        return in_range & (
            self._blocks.take(block_indices, mode="clip") & patterns == patterns
        )

    def _locate(
        self, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        mixed = _mix_hashes(hashes)
        pattern_indices = (mixed >> (32 - _PATTERN_BITS)) & ((1 << _PATTERN_BITS) - 1)
        return (
            starts + ((mixed >> 32) * sizes >> 32).view(np.int64),
            self._patterns[pattern_indices.view(np.int64)],
        )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 31)) * _FINISH
