from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm import queries
from pitchlake.llm.best_fit import best_fit_decreasing, bin_count_lower_bound
from pitchlake.llm.packing import pack_pieces
from tests.llm.support import assert_contiguous, expected_chunks
from tests.support.rows import collect_tuples


def bin_packing_cases(max_items: int) -> st.SearchStrategy[tuple[int, list[int]]]:
    return st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), max_size=max_items))
    )


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    states = {()}
    for length in lengths:
        new_bin_states = {(*loads, length) for loads in states}
        existing_bin_states = {
            (*loads[:i], load + length, *loads[i + 1 :])
            for loads in states
            for i, load in enumerate(loads)
        }
        states = {
            tuple(sorted(loads))
            for loads in new_bin_states | existing_bin_states
            if max(loads) <= capacity
        }
    return min(map(len, states))


@settings(deadline=None)
@given(bin_packing_cases(60))
def test_segment_tree_best_fit_matches_linear_scan(problem):
    capacity, lengths = problem
    loads = [0] * len(lengths)
    for length in sorted(lengths, reverse=True):
        loads[
            loads.index(max(load for load in loads if load + length <= capacity))
        ] += length
    bins, offsets = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    assert sorted(np.bincount(bins, lengths)) == sorted(filter(None, loads))
    assert_contiguous(zip(bins, offsets, lengths), capacity)


@settings(deadline=None, max_examples=400)
@given(bin_packing_cases(9))
def test_lower_bound_is_between_volume_bound_and_optimum(problem):
    capacity, lengths = problem
    bound = bin_count_lower_bound(np.array(lengths, np.int64), capacity)
    assert sum(lengths) / capacity <= bound <= optimal_bin_count(lengths, capacity)


@pytest.mark.parametrize(
    ("lengths", "bound"), [([51] * 10, 10), ([34] * 30, 15), ([80] * 5 + [25] * 8, 7)]
)
def test_lower_bound_is_tighter_than_volume_bound(lengths, bound):
    assert (
        bin_count_lower_bound(np.array(lengths), 100) == bound > -(-sum(lengths) // 100)
    )


def test_repacking_across_partitions_reduces_sequence_count(spark):
    chunks_df = spark.createDataFrame(
        pa.table({"length": np.random.default_rng(2).integers(150, 700, 3000)})
    )
    sequence_counts = []
    for rounds in (0, 3, None):
        packed_df, bounds_df = pack_pieces(
            chunks_df, 1000, partition_pieces=100, rounds=rounds
        )
        assert collect_tuples(packed_df, "length") == collect_tuples(
            chunks_df, "length"
        )
        sequence_counts.append(
            assert_contiguous(
                collect_tuples(packed_df, "sequence_id", "offset", "length"), 1000
            )
        )
        bounds_valid_expr = (
            "bool_and(lower_bound BETWEEN n_tokens / 1000 AND n_sequences)"
        )
        assert collect_tuples(bounds_df, "sum(n_sequences)", bounds_valid_expr) == [
            (sequence_counts[-1], True)
        ]
    assert sequence_counts[2] < sequence_counts[1] < sequence_counts[0]


def test_handles_edge_case_rows(spark):
    rows = [(None, 4, "x"), (None, 4, "x"), (1, 8, "x"), (2, None, "x"), (3, 0, "x")]
    chunks_df = spark.createDataFrame(
        rows, "item long, length int, piece string"
    ).selectExpr("*", "'' offset", "1 part")
    packed_df = pack_pieces(chunks_df, 8).placed
    assert packed_df.columns == [
        "item",
        "length",
        "piece",
        "part",
        "sequence_id",
        "offset",
    ]
    assert collect_tuples(packed_df, "item", "offset") == [
        (None, 0),
        (None, 4),
        (1, 0),
        (2, None),
        (3, None),
    ]
    assert all(df.isEmpty() for df in pack_pieces(chunks_df.limit(0)))
    with pytest.raises(ValueError):
        pack_pieces(chunks_df, 7)


def test_corpus_packing_is_lossless_and_near_optimal(spark, corpus_dir, corpus):
    packed_df = queries.packed_pieces(spark, corpus_dir)
    chunks = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in expected_chunks(queries.WORD_VOCABULARY, corpus, 2048, 0)
    ]
    assert (
        collect_tuples(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == chunks
    )
    n_sequences = assert_contiguous(
        collect_tuples(packed_df, "sequence_id", "offset", "length"), 2048
    )
    assert n_sequences <= 1 + 1.005 * sum(chunk[3] for chunk in chunks) / 2048
    assert collect_tuples(
        packed_df.select("part", "n_sequences").distinct(), "sum(n_sequences)"
    ) == [(n_sequences,)]
