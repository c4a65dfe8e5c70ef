"""Group the spelling variants in a vocabulary under their most frequent forms.

Each word's single-character edits are probed against broadcast Bloom filters of the vocabulary. Only the hits are
shuffled, and a join with the vocabulary removes false positives, so the result is exact. Filters larger than
FILTER_BYTES are built, broadcast and probed one block range at a time, using only words of the relevant lengths.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.columns import sanitize_text
from pitchlake.llm.ragged import iter_bounded_batches, from_binary
from pitchlake.llm.word_filters import (
    BLOCK_BYTES,
    BloomFilters,
    WordCodePoints,
    ShardLayout,
)
from pitchlake.operators.joins import lookup
from pitchlake.operators.rows import union_all
from pitchlake.session import materialize

MIN_LENGTH, MIN_COUNT = 5, 3

# Minimum ratio of a form's frequency to that of its variant.
DOMINANCE_RATIO = 2

# Maximum size of one broadcast, and the Bloom filter bits allocated per letter of the vocabulary.
FILTER_BYTES, BITS_PER_LETTER = 32 << 20, 3.0

# The Latin letters of ASCII and of the Latin-1 supplement.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# Size of a batch of words, small enough for its hashes to fit in the CPU cache.
_BATCH_BYTES = 1 << 15


def extract_words(column: Column | str = "text") -> Column:
    """Extract all WORD_PATTERN matches from a text of any length, lowercasing A-Z. Null gives an empty array."""
    lowered = F.translate(
        sanitize_text(column), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Count rows per `word` as `n`, keeping words with at least `min_length` code points and `min_count` rows."""
    long_words = occurrences.select("word").where(F.length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )


def group_variants(
    vocabulary: DataFrame,
    dominance: float = DOMINANCE_RATIO,
    filter_bytes: int = FILTER_BYTES,
    bits_per_letter: float = BITS_PER_LETTER,
) -> DataFrame:
    """Return each `word` with its `form`, `root`, count `n`, neighbour count `n_near` and form count `form_n`.

    Words are neighbours if their Levenshtein distance is one code point. A word's form is its most frequent neighbour
    (ties broken by code point order) if that has at least `dominance` times the word's count; otherwise it is null.
    `root` is the end of the chain of forms; a word without a form is its own root. Words may have any length. Counts
    of duplicate words are summed, rows with a null or empty word or without a positive count are dropped, other
    columns are ignored, and empty input gives an empty result.
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, or forms could run in circles")
    valid = vocabulary.select(
        sanitize_text("word").alias("word"), F.col("n").cast("long")
    ).where("word != '' AND n > 0")
    words = materialize(valid.groupBy("word").agg(F.sum("n").alias("n")))

    symmetric_pairs = find_near_pairs(words, filter_bytes, bits_per_letter).selectExpr(
        "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    )
    rank = F.when(
        F.col("other_n") >= dominance * F.col("n"),
        F.struct((-F.col("other_n")).alias("rarity"), "other"),
    )
    neighbourhoods = union_all([symmetric_pairs, words]).groupBy("word", "n")
    best_matches = neighbourhoods.agg(
        F.count("other").alias("n_near"), F.min(rank).alias("best")
    )
    word_forms = best_matches.selectExpr(
        "word", "best.other AS form", "n", "n_near", "-best.rarity AS form_n"
    )
    return _with_roots(materialize(word_forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_near_pairs(
    words: DataFrame,
    filter_bytes: int = FILTER_BYTES,
    bits_per_letter: float = BITS_PER_LETTER,
) -> DataFrame:
    """Return unique pairs one edit apart (`word`, `n`, `other`, `other_n`) from materialized, distinct `words`."""
    # Both collects are bounded: k distinct word lengths need at least k * k / 2 letters, and Unicode is finite.
    layout = ShardLayout.sized(
        dict(words.groupBy(F.length("word")).count().collect()), bits_per_letter
    )
    alphabet = "".join(
        letter
        for (letter,) in words.mapInArrow(_collect_alphabet, "letter string")
        .distinct()
        .collect()
    )

    n_blocks = int(layout.bounds[-1])
    step = max(filter_bytes // BLOCK_BYTES, 1)
    block_ranges = [
        range(start, min(start + step, n_blocks)) for start in range(0, n_blocks, step)
    ]
    positives = [
        _probe_bloom_filters(words, layout, blocks, alphabet) for blocks in block_ranges
    ]
    candidates = union_all(positives or [words.withColumn("other", F.col("word"))])
    return candidates.join(words.toDF("other", "other_n").hint("shuffle_hash"), "other")


def _collect_alphabet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = set().union(
        *(set(from_binary(batch["word"])[0].tobytes().decode()) for batch in batches)
    )
    yield pa.record_batch({"letter": pa.array(sorted(letters), pa.string())})


def _probe_bloom_filters(
    words: DataFrame, layout: ShardLayout, blocks: range, alphabet: str
) -> DataFrame:
    """Return `word`, `n` and the edited word as `other` for each edit that hits the given Bloom filter blocks."""
    min_length, max_length = layout.lengths_in(blocks)
    length = F.length("word")
    bloom_blocks = _build_bloom_blocks(
        words.where(length.between(min_length, max_length)), layout, blocks
    )
    broadcast_blocks = words.sparkSession.sparkContext.broadcast(bloom_blocks)

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = BloomFilters(layout, blocks.start, broadcast_blocks.value)
        for batch in iter_bounded_batches(batches, "word", _BATCH_BYTES):
            code_points = WordCodePoints(batch["word"])
            hits, fills = zip(*filters.likely_edits(code_points, alphabet))
            hit_idx = np.concatenate(hits)
            fill_idx = np.repeat(np.arange(len(fills)), [len(group) for group in hits])
            matches = batch.take(code_points.owners[hit_idx]).append_column(
                "fill", pa.array(fills).take(fill_idx)
            )
            yield matches.append_column(
                "place", pa.array(code_points.positions[hit_idx] + 1, pa.int32())
            )

    probe_words = words.where(length.between(min_length, max_length + 1))
    edits = probe_words.mapInArrow(probe, "word string, n long, fill string, place int")
    positives = materialize(
        edits.select("word", "n", F.overlay("word", "fill", "place", 1).alias("other"))
    )
    broadcast_blocks.destroy()
    return positives


def _build_bloom_blocks(
    words: DataFrame, layout: ShardLayout, blocks: range
) -> np.ndarray:
    """Build the given Bloom filter blocks. Executors aggregate the bits, so at most one row per block is collected."""

    def hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = BloomFilters(layout)
        for batch in iter_bounded_batches(batches, "word", _BATCH_BYTES):
            block, bits = filters.entries(WordCodePoints(batch["word"]))
            yield pa.record_batch({"block": block, "bits": bits.view(np.int64)})

    entries = words.select("word").mapInArrow(hash_words, "block long, bits long")
    entries_in_range = entries.where(F.col("block").between(blocks[0], blocks[-1]))
    combined = (
        entries_in_range.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bloom_blocks = np.zeros(len(blocks), np.uint64)
    bloom_blocks[combined["block"].to_numpy() - blocks.start] = (
        combined["bits"].to_numpy().view(np.uint64)
    )
    return bloom_blocks


def _with_roots(word_forms: DataFrame) -> DataFrame:
    """Add `root` by pointer jumping. Counts grow geometrically along a chain of forms, so this converges quickly."""
    pointers = word_forms.where("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS is_open"
    )
    while not pointers.where("is_open").isEmpty():
        next_hops = pointers.selectExpr(
            "word AS via", "root AS beyond", "is_open AS goes_on"
        )
        advanced = lookup(pointers.where("is_open"), next_hops, via="root")
        advanced = advanced.selectExpr(
            "word", "coalesce(beyond, root) AS root", "goes_on IS TRUE AS is_open"
        )
        pointers = materialize(advanced.union(pointers.where("NOT is_open")))
    return word_forms.join(pointers, "word", "left").withColumn(
        "root", F.coalesce("root", "word")
    )
