"""Vectorized pre-tokenization: split a batch of texts into the words that byte-pair merges cannot cross.

Both modes separate runs of letters, numbers and other symbols, and split off English contractions.
When whitespace is kept, a space attaches to the following word. When it is dropped, each digit is its own word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from pitchlake.llm.ragged import from_binary, to_binary

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Suffixes that form a contraction after an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Unicode has no letters, numbers or whitespace at or above this code point.
_CLASSIFIED_CODE_POINTS = 0x40000


def character_classes() -> np.ndarray:
    """Return the class of each code point. Uses the tokenizers library, whose Unicode version differs from Python's."""
    code_points = np.r_[:0xD800, 0xE000:_CLASSIFIED_CODE_POINTS].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(_CLASSIFIED_CODE_POINTS + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matching_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        classes[np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes


def split_words(
    texts: pa.Array, classes: np.ndarray, keep_space: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat UTF-8 array, and each text's offset into that array."""
    data, offsets = from_binary(texts)
    byte_classes = _byte_classes(data, classes)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]
    if keep_space:
        _split_trailing_spaces(
            is_word_start,
            data,
            np.flatnonzero(
                (byte_classes == _SPACE) & is_word_start[1:] & ~is_text_start[1:]
            ),
        )
    else:
        is_word_start[:-1] |= (byte_classes == _NUMBER) & ~_is_continuation_byte(data)
    _split_contractions(is_word_start, data, offsets)

    bounds = np.flatnonzero(is_word_start)
    words = to_binary(data, bounds)
    word_starts = bounds[:-1]
    if not keep_space:
        is_non_space = byte_classes[word_starts] != _SPACE
        words = words.filter(is_non_space)
        word_starts = word_starts[is_non_space]
    return words, np.searchsorted(word_starts, offsets)


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def _byte_classes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(classes[:256].tobytes()), np.uint8
    )
    lead_indices = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0)
    for width in (2, 3, 4):
        char_starts = lead_indices[widths == width]
        code_points = (data[char_starts] & (0x7F >> width)).astype(np.int32)
        for offset in range(1, width):
            code_points = code_points << 6 | data[char_starts + offset] & 0x3F
        byte_classes[char_starts[:, None] + np.arange(width)] = classes.take(
            code_points, mode="clip"
        )[:, None]
    return byte_classes


def _split_trailing_spaces(
    is_word_start: np.ndarray, data: np.ndarray, byte_indices: np.ndarray
) -> None:
    """Split off the whitespace characters ending at `byte_indices`. An ASCII space attaches to the following word."""
    is_word_start[byte_indices[data[byte_indices] == ord(" ")] + 1] = False
    while (is_continuation := _is_continuation_byte(data[byte_indices])).any():
        byte_indices = byte_indices - is_continuation
    is_word_start[byte_indices] = True


def _split_contractions(
    is_word_start: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    remaining_bytes = (
        offsets[np.searchsorted(offsets, apostrophes, side="right")] - apostrophes
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes > len(suffix)]
        for distance, byte in enumerate(suffix, 1):
            matches = matches[data[matches + distance] == byte]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
