from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm import pivots, queries, simhash
from pitchlake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_fingerprint,
    build_fingerprint_edges,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support.rows import collect_tuples


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> set[tuple[int, int]]:
    is_close = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    return set(map(tuple, np.argwhere(np.triu(is_close, 1)).tolist()))


def min_node_by_component(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_skewed_fingerprints() -> np.ndarray:
    """Return random fingerprints, a chain with Hamming distance 2 per step, and a dense cluster (a third of the total)."""
    rng, chain = Random(5), [2**64 - 1]
    for _ in range(40):
        chain.append(chain[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 2)))
    varying_bits = rng.sample(range(64), 16)
    cluster = [
        sum(1 << bit for bit in varying_bits if rng.random() < 0.5) for _ in range(400)
    ]
    return np.unique(
        np.array(
            [*chain, *cluster, *(rng.getrandbits(64) for _ in range(760))], np.uint64
        )
    )


@settings(deadline=None)
@given(st.text("aAbÄä \t\n\x0b\x0c\r\x1c\x85\u00a0", max_size=30))
def test_fingerprint_matches_reference(text):
    assert compute_fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_corpus_near_duplicates_match_brute_force(spark, corpus_dir, corpus):
    ids = [doc_id for doc_id, _ in corpus]
    fingerprints = [reference_fingerprint(text) for _, text in corpus]
    edges = [
        (ids[a], ids[b])
        for a, b in brute_force_close_pairs(np.array(fingerprints, np.uint64), 2)
    ]
    component_ids = min_node_by_component(ids, edges)
    expected = sorted(
        (doc_id, f"{fp:016x}", component_ids[doc_id])
        for doc_id, fp in zip(ids, fingerprints)
    )
    assert collect_tuples(queries.near_duplicates(spark, corpus_dir), "*") == expected


@pytest.mark.parametrize("max_distance", [1, 2, 5])
def test_pivot_table_finds_all_close_pairs(max_distance):
    fingerprints = make_skewed_fingerprints()
    actual = [
        tuple(sorted(pair))
        for batch in pivots.find_close_pairs(fingerprints, max_distance)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == sorted(brute_force_close_pairs(fingerprints, max_distance))


def test_pivot_table_prunes_nearly_all_random_pairs():
    pivot_distances = pivots.compute_pivot_distances(
        np.random.default_rng(1).integers(0, 2**64, 4000, np.uint64)
    )
    assert (
        sum(len(left) for left, _ in pivots.find_candidate_pairs(pivot_distances, 2))
        < 10
    )


def test_splitting_oversized_shards_preserves_connected_components(spark):
    fingerprints = make_skewed_fingerprints()
    nodes = fingerprints.view(np.int64).tolist()
    df = spark.createDataFrame(pa.table({"fingerprint": nodes + nodes[:50]}))
    sizes_df = (
        simhash._assign_shards(df.distinct(), n_sections=3, shard_rows=16)
        .groupBy("agreed", "slot")
        .count()
    )
    ((max_shard_size, n_masks),) = collect_tuples(
        sizes_df, "max(count)", "count(DISTINCT agreed)"
    )
    assert max_shard_size <= 16 and n_masks > 3

    all_edges = [
        (nodes[a], nodes[b]) for a, b in brute_force_close_pairs(fingerprints, 2)
    ]
    forest_edges = collect_tuples(build_fingerprint_edges(df, shard_rows=16), "*")
    assert min_node_by_component(nodes, forest_edges) == min_node_by_component(
        nodes, all_edges
    )


def test_drops_near_duplicate_and_keeps_distinct_documents(spark):
    rows = [
        (3, random_text(1, 4000)),
        (4, random_text(1, 4000).upper() + " end"),
        (5, random_text(2, 4000)),
    ]
    assert collect_tuples(drop_near_duplicates(documents(spark, rows)), "doc_id") == [
        (3,),
        (5,),
    ]


def test_handles_edge_case_rows(spark):
    df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    result_df = find_near_duplicates(df)
    assert collect_tuples(
        result_df.where("fingerprint = 0"), "doc_id", "component_id"
    ) == [(1, 1), (2, 1), (3, 1)]
    assert collect_tuples(
        result_df.where("doc_id IS NULL"), "component_id", "kept"
    ) == [(None, True), (5, False)]
    expected = [
        row + tuple(CONFLICTING_COLUMNS)
        for i, row in enumerate(EDGE_CASE_ROWS)
        if i not in (1, 2, 5, 7)
    ]
    assert collect_tuples(drop_near_duplicates(df), "*") == sort_rows(expected)


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
