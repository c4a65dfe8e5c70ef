from __future__ import annotations

from functools import reduce

import pytest
import xxhash

from pitchlake.llm.winnowing import (
    GRAM_WORDS,
    WINDOW,
    format_fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    winnow,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.rows import collect_dicts, get_final_plan, collect_tuples


def reference_fingerprints(
    text: str | None, gram_words: int, window: int
) -> list[dict]:
    """Compute winnowing fingerprints by brute force, hashing each k-gram independently and scanning every window."""
    normalized = "".join(
        f" {char} " if char in "漢字" else char for char in (text or "").lower()
    )
    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), 42) >> gram_words
        for word in normalized.split()
    ]
    starts = range(max(len(word_hashes) - gram_words, 0) + 1) if word_hashes else []
    gram_hashes = [
        reduce(lambda acc, x: acc << 1 ^ x, word_hashes[i : i + gram_words])
        for i in starts
    ]
    windows = (
        [starts[i : i + window] for i in range(max(len(gram_hashes) - window, 0) + 1)]
        if word_hashes
        else []
    )
    selected_positions = {
        min(reversed(positions), key=gram_hashes.__getitem__) for positions in windows
    }
    return [
        {"position": position, "hash": gram_hashes[position]}
        for position in sorted(selected_positions)
    ]


@pytest.mark.parametrize(
    ("gram_words", "window"), [(GRAM_WORDS, WINDOW), (1, 1), (2, 7)]
)
def test_fingerprints_match_brute_force_including_ties_and_edge_cases(
    spark, gram_words, window
):
    texts = [
        *(random_text(n, n) for n in range(1, 75)),
        "la " * 40,
        "tick tock " * 30,
        "A\n\tb  C d e f",
    ]
    df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )
    actual = collect_dicts(
        fingerprint_documents(df, gram_words, window).select("text", "fingerprint")
    )
    assert len(actual) == len(texts) + len(EDGE_CASE_ROWS)
    for row in actual:
        assert row["fingerprint"] == reference_fingerprints(
            row["text"], gram_words, window
        )


def test_shared_passage_at_guarantee_threshold_matches_at_same_relative_offset(spark):
    passage = random_text(0, GRAM_WORDS + WINDOW - 1)
    rows = [
        (
            offset,
            f"{random_text(offset, offset)} {passage} {random_text(offset + 100, 30)}",
        )
        for offset in range(1, 60)
    ]
    actual = collect_dicts(fingerprint_documents(documents(spark, rows)))
    aligned_fingerprints = [
        {(fp["position"] - row["doc_id"], fp["hash"]) for fp in row["fingerprint"]}
        for row in actual
    ]
    assert set.intersection(*aligned_fingerprints)


def test_jaccard_similarity_approximates_text_overlap(spark):
    a, b, c = (random_text(seed, 3000) for seed in range(3))
    pairs = [(a, a.upper()), (f"{a} {b}", f"{c} {a}"), (a, b), (a, ""), (None, " ")]
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "n int, left string, right string"
    )
    similarities = collect_tuples(
        df.select(
            "n", jaccard_similarity(winnow("left"), winnow("right")).alias("likeness")
        ),
        "*",
    )
    assert [value for _, value in similarities] == pytest.approx(
        [1, 1 / 3, 0, 0, 1], abs=0.02
    )


def test_formats_fingerprint_with_positions_without_udf_or_shuffle(spark):
    formatted_df = (
        spark.range(1)
        .selectExpr("string(id) AS text")
        .select(format_fingerprint(winnow("text")).alias("spelled"))
    )
    assert collect_tuples(formatted_df, "*") == [
        (f"0:{reference_fingerprints('0', GRAM_WORDS, WINDOW)[0]['hash']:X}",)
    ]
    assert not any(
        operator in get_final_plan(formatted_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_handles_empty_input(spark):
    assert fingerprint_documents(documents(spark, [])).isEmpty()
