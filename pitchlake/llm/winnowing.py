"""Document fingerprinting by winnowing, as column expressions that run in the JVM without a shuffle.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (SIGMOD
2003). A rolling hash is computed over the text's word k-grams. The minimum of each window of consecutive hashes
is selected along with its position, taking the rightmost on a tie. Two texts that share `gram_words + window - 1`
consecutive words therefore share a selected hash within that passage, and a selected hash never represents
fewer than `gram_words` shared words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.columns import sanitize_text

GRAM_WORDS = 5
WINDOW = 8

# Thai, kana and ideographs are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0e7f\u3040-\u9fff"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"

# Appending to an array copies it, so the hash is seeded every _LANE_WIDTH words and all lanes advance in lockstep.
_LANE_BITS = 4
_LANE_WIDTH = 1 << _LANE_BITS


def fingerprint_documents(
    documents: DataFrame, gram_words: int = GRAM_WORDS, window: int = WINDOW
) -> DataFrame:
    """Add or replace the `fingerprint` column, computed over each row's full text. Duplicate rows are kept."""
    return documents.withColumn("fingerprint", winnow("text", gram_words, window))


def winnow(
    text: Column | str, gram_words: int = GRAM_WORDS, window: int = WINDOW
) -> Column:
    """Return a text's fingerprint: the `position` (0-based word index) and `hash` of each selected k-gram, in order.

    Case and whitespace differences are ignored. A text shorter than a k-gram is treated as one k-gram, and one
    with fewer than `window` k-grams as one window. Nulls and texts without words yield an empty fingerprint.
    """
    if not 1 <= gram_words <= 16 or window < 1:
        raise ValueError("a k-gram has 1 to 16 words, and a window at least one k-gram")

    def build_fingerprint(hashes: Column) -> Column:
        positions = F.array_distinct(_window_minima(hashes, window))
        return F.transform(
            positions,
            lambda pos: F.struct(pos.alias("position"), hashes[pos].alias("hash")),
        )

    return _bind_once(kgram_hashes(text, gram_words), build_fingerprint)


def kgram_hashes(text: Column | str, gram_words: int = GRAM_WORDS) -> Column:
    """Return the rolling hash of each k-gram: a polynomial over GF(2), updated with two shifts and two XORs."""

    def add_word(acc: Column, word_hash: Column) -> Column:
        return F.shiftleft(acc, 1).bitwiseXOR(word_hash)

    def hash_kgrams(word_hashes: Column) -> Column:
        last_start = F.size(word_hashes) - gram_words

        def advance_lanes(lanes: Column, step: Column) -> Column:
            def roll_hash(state: Column, lane: Column) -> Column:
                outgoing_pos = lane * _LANE_WIDTH + step
                partial_hash = state.bitwiseXOR(
                    F.shiftleft(F.get(word_hashes, outgoing_pos), gram_words - 1)
                )
                return add_word(
                    partial_hash, F.get(word_hashes, outgoing_pos + gram_words)
                )

            return F.concat(lanes, F.array(F.transform(lanes[step], roll_hash)))

        def flatten_lanes(lanes: Column) -> Column:
            return F.transform(
                F.sequence(F.lit(0), last_start),
                lambda pos: lanes[pos % _LANE_WIDTH][F.shiftright(pos, _LANE_BITS)],
            )

        lane_starts = F.sequence(F.lit(0), last_start, F.lit(_LANE_WIDTH))
        seeds = F.transform(
            lane_starts,
            lambda start: reduce(
                add_word, (word_hashes[start + step] for step in range(gram_words))
            ),
        )
        rolling_hashes = F.aggregate(
            F.lit(list(range(_LANE_WIDTH - 1))),
            F.array(seeds),
            advance_lanes,
            flatten_lanes,
        )
        return (
            F.when(last_start >= 0, rolling_hashes)
            .when(
                F.size(word_hashes) > 0,
                F.array(F.aggregate(word_hashes, F.lit(0).cast("long"), add_word)),
            )
            .otherwise(word_hashes)
        )

    words = F.regexp_extract_all(F.lower(sanitize_text(text)), F.lit(_WORD_PATTERN), 0)
    # Leave the high bits of each word hash clear so that no bit is shifted out while the word is in a k-gram.
    return _bind_once(
        F.transform(
            words, lambda word: F.shiftrightunsigned(F.xxhash64(word), gram_words)
        ),
        hash_kgrams,
    )


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    left_hashes, right_hashes = (
        F.transform(fingerprint, lambda entry: entry["hash"])
        for fingerprint in (left, right)
    )
    intersection_size = F.size(F.array_intersect(left_hashes, right_hashes))
    union_size = F.size(F.array_union(left_hashes, right_hashes))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(fingerprint: Column | str) -> Column:
    """Format a fingerprint as space-separated `position:hash` pairs, with the hash in hexadecimal."""
    return F.array_join(
        F.transform(
            fingerprint,
            lambda entry: F.concat_ws(":", entry["position"], F.hex(entry["hash"])),
        ),
        " ",
    )


def _window_minima(hashes: Column, window: int) -> Column:
    """Return the position of each window's rightmost minimum, in log(window) passes that double the window width."""

    def rightmost_argmin(left_pos: Column, right_pos: Column) -> Column:
        return F.when(hashes[right_pos] <= hashes[left_pos], right_pos).otherwise(
            left_pos
        )

    def widen_windows(minima: Column, increment: int) -> Column:
        shift = F.least(F.lit(increment), F.size(minima) - 1)
        count = F.size(minima) - shift
        return F.zip_with(
            F.slice(minima, 1, count),
            F.slice(minima, shift + 1, count),
            rightmost_argmin,
        )

    minima, width = F.sequence(F.lit(0), F.size(hashes) - 1), 1
    while width < window:
        step = min(width, window - width)
        minima, width = (
            _bind_once(minima, lambda prev_minima: widen_windows(prev_minima, step)),
            width + step,
        )
    return F.when(F.size(hashes) > 0, minima).otherwise(F.array())


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inlining it in a lambda would recompute it for every element."""
    return F.transform(F.array(value), body)[0]
