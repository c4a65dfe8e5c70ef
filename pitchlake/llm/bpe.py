"""Byte-pair encoding (Sennrich, Haddow and Birch, ACL 2016) with batched merge rounds, and decoding.

The distinct words of a batch are stored in one flat symbol array. In each round, every word merges its
lowest-ranked pair, only pairs adjacent to a merge are re-ranked, and fully merged words leave the active set.
Token ids match those of the tokenizers library. `tokens.py` runs this on Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pitchlake.llm.ragged import (
    iter_bounded_spans,
    from_binary,
    lengths_to_offsets,
    to_binary,
)
from pitchlake.llm.vocabulary import NO_MERGE, Vocabulary
from pitchlake.llm.word_splitting import split_words

# Token id dtype, also used for ids serialized in binary columns.
ID_TYPE = np.dtype("<u4")

# Sentinel rank for a word's last symbol, which has no following symbol to merge with.
_WORD_END = NO_MERGE + 1
_NO_ID = -1

# Symbols per merge batch: large, but small enough to fit in the CPU cache.
_MAX_SYMBOLS_PER_ROUND = 1 << 18


def encode(
    texts: list[str], vocabulary: Vocabulary, end_id: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as flat token ids and per-text offsets. If given, `end_id` is appended to every text."""
    split_texts = vocabulary.split_specials(texts)
    segments = pa.array(
        [
            vocabulary.normalize(segment)
            for parts in split_texts
            for segment in parts[::2]
        ],
        pa.large_string(),
    )
    ids, offsets = _encode_ordinary(segments, vocabulary)

    terminator_id = _NO_ID if end_id is None else end_id
    suffix_ids = np.array(
        [
            i
            for parts in split_texts
            for i in (*map(vocabulary.special_ids.get, parts[1::2]), terminator_id)
        ],
        np.int64,
    )
    has_suffix = suffix_ids != _NO_ID
    ids = np.insert(ids, offsets[1:][has_suffix], suffix_ids[has_suffix])
    return (
        ids,
        (offsets + lengths_to_offsets(has_suffix))[
            lengths_to_offsets([len(parts) // 2 + 1 for parts in split_texts])
        ],
    )


def decode(ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> list[str]:
    """Decode each row of token ids to text.

    End-of-word markers become spaces, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    data, byte_offsets = from_binary(
        vocabulary.spellings.take(pa.array(ids, mask=ids >= len(vocabulary)))
    )
    return [
        text_bytes.decode(errors="replace")
        for text_bytes in to_binary(data, byte_offsets[offsets]).to_pylist()
    ]


def apply_merges(
    symbols: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
) -> None:
    """Apply BPE merges in place to words of the given `lengths`.

    Each merged token overwrites its first symbol, and its remaining symbols are set to -1.
    """
    positions = np.arange(len(symbols), dtype=np.int32)
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    ranks[np.cumsum(lengths) - 1] = _WORD_END
    while len(positions):
        word_ends = np.flatnonzero(ranks == _WORD_END) + 1
        lengths = np.diff(word_ends, prepend=0)
        min_ranks = np.repeat(np.minimum.reduceat(ranks, word_ends - lengths), lengths)
        is_active = min_ranks < NO_MERGE
        merge_idx = _drop_overlapping_pairs(
            np.flatnonzero((ranks == min_ranks) & is_active)
        )

        symbols[positions[merge_idx]] = vocabulary.merged_ids[ranks[merge_idx]]
        symbols[positions[merge_idx + 1]] = _NO_ID
        ranks[merge_idx] = ranks[merge_idx + 1]
        non_final_idx = merge_idx[ranks[merge_idx] != _WORD_END]
        ranks[non_final_idx] = vocabulary.ranks(
            symbols[positions[non_final_idx]], symbols[positions[non_final_idx + 2]]
        )
        prev_idx = merge_idx[ranks[merge_idx - 1] != _WORD_END] - 1
        ranks[prev_idx] = vocabulary.ranks(
            symbols[positions[prev_idx]], symbols[positions[prev_idx + 1]]
        )

        is_active[merge_idx + 1] = False
        positions = positions[is_active]
        ranks = ranks[is_active]


def _drop_overlapping_pairs(pair_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in 'aaaa'), starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_idx, prepend=-2) > 1, pair_idx, 0)
    )
    return pair_idx[(pair_idx - run_starts) & 1 == 0]


def _encode_ordinary(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    words, word_offsets = split_words(
        texts, vocabulary.classes, keep_space=vocabulary.lossless
    )
    dict_encoded = words.dictionary_encode()
    data, offsets = from_binary(dict_encoded.dictionary)
    symbols = vocabulary.byte_ids[data]
    last_byte_idx = offsets[1:] - 1
    lengths = np.diff(offsets)
    symbols[last_byte_idx] = vocabulary.last_byte_ids[data[last_byte_idx]]
    for span in iter_bounded_spans(lengths, _MAX_SYMBOLS_PER_ROUND):
        apply_merges(
            symbols[offsets[span.start] : offsets[span.stop]], lengths[span], vocabulary
        )

    is_token = symbols != _NO_ID
    ids_per_word = to_binary(
        symbols[is_token].astype(ID_TYPE), lengths_to_offsets(is_token)[offsets]
    )
    ids, id_offsets = from_binary(ids_per_word.take(dict_encoded.indices), ID_TYPE)
    return ids, id_offsets[word_offsets]
