"""Load a byte-level BPE vocabulary from the `tokenizers` JSON format into flat lookup tables."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import normalizers

from pitchlake.llm.word_splitting import character_classes

NO_MERGE = np.iinfo(np.int32).max - 1

# Bytes that map to their own code point in the byte-level alphabet. The rest map to U+0100, U+0101 and so on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# The two supported normalizer and pre-tokenizer configurations, as they appear in tokenizer files.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_CASED_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": _BYTE_LEVEL_CONFIG | {"use_regex": True},
}
_UNCASED_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL_CONFIG | {"use_regex": False},
        ],
    },
}

# Capital sigma, whose lowercase in Python depends on its position, and blocks that gain capitals in newer Unicode.
_AMBIGUOUS_CASE_PATTERN = re.compile(
    "[\u03a3\u1c80-\u1c8f\ua720-\ua7ff\uab30-\uab6f\U00010000-\U0001efff]"
)


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables, shipped to executors in the task closure (about 2 MB for 50,000 tokens)."""

    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    spellings: pa.Array
    special_ids: dict[str, int]
    classes: np.ndarray
    lossless: bool

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> Vocabulary:
        """Load a tokenizer file from `directory`, which defaults to the TOKENIZER_DIR environment variable.

        Raises `ValueError` if the tokenizer's behavior cannot be reproduced exactly.
        """
        config = json.loads(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            )
        )
        _check_supported(config)
        model = config["model"]
        ids = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        alphabet = _byte_level_alphabet()
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes = [b""] * (1 + max([*ids.values(), *special_ids.values()]))
        for token, token_id in ids.items():
            stem = token.removesuffix(word_suffix)
            token_bytes[token_id] = stem.translate(char_to_byte).encode(
                "latin-1"
            ) + b" " * (stem != token)
        for token, token_id in special_ids.items():
            token_bytes[token_id] = token.encode()

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        left, right, merged = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
        ).T
        _check_merge_order(left, right, merged, len(token_bytes))
        keys = left * len(token_bytes) + right
        return cls(
            byte_ids=np.array([ids[char] for char in alphabet], np.int32),
            last_byte_ids=np.array(
                [ids[char + word_suffix] for char in alphabet], np.int32
            ),
            pair_keys=np.sort(keys),
            pair_ranks=np.argsort(keys).astype(np.int32),
            merged_ids=merged.astype(np.int32),
            spellings=pa.array(token_bytes, pa.large_binary()),
            special_ids=special_ids,
            classes=character_classes(),
            lossless=config["normalizer"] is None,
        )

    def __len__(self) -> int:
        return len(self.spellings)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each id pair by binary search, returning NO_MERGE for pairs without a merge."""
        keys = left.astype(np.int64) * len(self) + right
        indices = np.searchsorted(self.pair_keys[:-1], keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], NO_MERGE
        )

    def split_specials(self, texts: list[str]) -> list[list[str]]:
        """Split each text into alternating plain text and special tokens, starting and ending with plain text."""
        pattern = "|".join(
            map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        return list(map(re.compile(f"({pattern or '(?!)'})").split, texts))

    def normalize(self, text: str) -> str:
        """Apply NFC normalization and lowercasing, unless the vocabulary is lossless.

        Uses `str.lower` when the result is guaranteed to match the `tokenizers` library.
        """
        if self.lossless:
            return text
        if (
            text.isascii()
            or unicodedata.is_normalized("NFC", text)
            and not _AMBIGUOUS_CASE_PATTERN.search(text)
        ):
            return text.lower()
        return normalizers.Lowercase().normalize_str(
            normalizers.NFC().normalize_str(text)
        )


def _byte_level_alphabet() -> list[str]:
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(fallback_code_points))
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    if {step: config[step] for step in _CASED_CONFIG} not in (
        _CASED_CONFIG,
        _UNCASED_CONFIG,
    ):
        raise ValueError("the normalizer or pre-tokenizer is not supported")
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError("only plain byte-level BPE is supported")
    unsupported_flags = "single_word", "lstrip", "rstrip", "normalized"
    if any(
        token[flag] for token in config["added_tokens"] for flag in unsupported_flags
    ):
        raise ValueError("added tokens must match exactly as written")


def _check_merge_order(
    left: np.ndarray, right: np.ndarray, merged: np.ndarray, vocab_size: int
) -> None:
    """Check that every merge ranks after the merges that produce its inputs.

    Merging all occurrences of a pair in a word at once is exact only if no merge can enable an earlier-ranked one.
    """
    ranks = np.arange(len(merged))
    producer_ranks = np.full(vocab_size, -1)
    np.maximum.at(producer_ranks, merged, ranks)
    if (np.maximum(producer_ranks[left], producer_ranks[right]) >= ranks).any():
        raise ValueError("a merge ranks before one that makes its parts")
