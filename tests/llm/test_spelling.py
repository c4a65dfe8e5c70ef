"""Tests for grouping spelling variants. All misspellings are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchlake.llm.spelling import (
    BITS_PER_LETTER,
    count_words,
    group_variants,
    extract_words,
)
from pitchlake.llm.word_filters import BloomFilters, WordCodePoints, ShardLayout
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support.rows import collect_tuples

WORD_COUNTS_SCHEMA = "word string, n long"


def reference_tokenize(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit_apart(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (left[1:] in (right, right[1:]) or left == right[1:])


def reference_groups(counts: dict[str, int], pairs=None) -> list[tuple]:
    neighbors = {word: [] for word in counts}
    for left, right in combinations(counts, 2) if pairs is None else pairs:
        if is_one_edit_apart(left, right):
            neighbors[left].append(right)
            neighbors[right].append(left)
    top_neighbors = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbors.items()
        if others
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def random_word_counts(
    seed: int, n_words: int, alphabet: str, max_length: int
) -> dict[str, int]:
    rng = Random(seed)
    return {
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length))): 1
        << rng.randrange(9)
        for _ in range(n_words)
    }


@pytest.mark.parametrize(
    "options",
    [{}, {"filter_bytes": 400}, {"bits_per_letter": 0.01}],
    ids=["one broadcast", "several broadcasts", "saturated filters"],
)
def test_variant_groups_match_brute_force(spark, options):
    counts = random_word_counts(1, 1_000, "abé\x00\U0001f600", 7)
    result_df = group_variants(
        spark.createDataFrame(list(counts.items()), WORD_COUNTS_SCHEMA), **options
    )
    assert collect_tuples(result_df, "*") == reference_groups(counts)


def test_bloom_filters_return_few_false_positives():
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    words = [
        word for word in random_word_counts(2, 20_000, alphabet, 14) if len(word) > 6
    ]
    layout = ShardLayout.sized(Counter(map(len, words)), BITS_PER_LETTER)
    code_points = WordCodePoints(pa.array(words))
    blocks = np.zeros(layout.bounds[-1], np.uint64)
    np.bitwise_or.at(blocks, *BloomFilters(layout).entries(code_points))
    n_hits = sum(
        len(hits)
        for hits, _ in BloomFilters(layout, 0, blocks).likely_edits(
            code_points, alphabet
        )
    )
    assert n_hits < 0.1 * len(words)


def test_variants_resolve_transitively_and_ties_break_alphabetically(spark):
    chain = {"a" * length: 1 << length for length in range(1, 40)}
    counts = chain | {"house": 3, "mouse": 6, "louse": 6, "horse": 5}
    actual = {
        row[0]: row[1:3]
        for row in collect_tuples(
            group_variants(
                spark.createDataFrame([*counts.items()], WORD_COUNTS_SCHEMA)
            ),
            "*",
        )
    }
    assert {actual[word][1] for word in chain} == {"a" * 39}
    assert (actual["house"], actual["horse"]) == (("louse", "louse"), (None, "horse"))


def test_counts_words_in_edge_case_texts(spark):
    rows = [*EDGE_CASE_ROWS, (9, "ÉCOLE École,ÉCOLE école2Straße×straße×STRAßE")]
    words_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "word", F.explode_outer(extract_words())
    )
    counts = Counter(word for _, text in rows for word in reference_tokenize(text))
    assert counts["École"] == 3
    assert dict(collect_tuples(count_words(words_df), "*")) == {
        w: n for w, n in counts.items() if len(w) >= 5 and n >= 3
    }


def test_handles_edge_case_rows(spark):
    long_word = "".join(Random(3).choices("abcdefgh", k=60_000))
    counts = {
        long_word: 9,
        long_word[1:]: 4,
        long_word[:-1] + "z": 3,
        "twice": 6,
        "twine": 3,
    }
    rows = [
        *(counts | {"twice": 3}).items(),
        ("twice", 3),
        (None, 5),
        ("", 5),
        ("twins", None),
        ("twite", 0),
    ]
    vocabulary_df = spark.createDataFrame(rows, WORD_COUNTS_SCHEMA).selectExpr(
        "1 AS form", "2 AS other", "*", "3 AS root"
    )
    assert collect_tuples(group_variants(vocabulary_df), "*") == reference_groups(
        counts
    )
    assert group_variants(vocabulary_df.limit(0)).isEmpty()
