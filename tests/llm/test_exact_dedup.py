from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pitchlake.llm import exact_dedup, queries
from pitchlake.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from pitchlake.operators.bloom import BROADCAST_SETTING
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_conflicting_columns,
)
from tests.support.rows import (
    assert_same_rows,
    collect_dicts,
    get_final_plan,
    run_sql,
    collect_tuples,
)


def test_corpus_duplicates_match_reference_sql(spark, corpus_dir):
    assert_same_rows(
        collect_dicts(queries.exact_duplicates(spark, corpus_dir)),
        run_sql(corpus_dir, queries.EXACT_DUPLICATES_SQL),
    )


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = [
        "a b",
        "a \t\n\x0b\x0c\rb",
        "a\nb",
        "a b ",
        "a b\n\n",
        "A b",
        "a\u00a0b",
        "ab",
    ]
    actual = collect_tuples(
        find_exact_duplicates(documents(spark, enumerate(texts))),
        "doc_id",
        "keep_id",
        "text_sha256",
    )
    assert [keep_id for _, keep_id, _ in actual] == [0, 0, 0, 3, 3, 5, 6, 7]
    assert actual[1][2] == hashlib.sha256(b"a b").hexdigest()


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 2), (13, 2), (13, 4)])
def test_result_is_independent_of_merge_tree_shape_on_skewed_data(
    spark, partitions, fan_in
):
    rows = [(i, "hot" if i % 3 == 2 else str(i % 250)) for i in range(600)]
    groups = {text: [i for i, other in rows if other == text] for _, text in rows}
    result_df = find_exact_duplicates(documents(spark, rows, partitions), fan_in)
    expected = [
        (i, groups[text][0], len(groups[text]), i == groups[text][0])
        for i, text in rows
    ]
    assert (
        collect_tuples(result_df, "doc_id", "keep_id", "group_size", "kept") == expected
    )


def test_merge_round_uses_one_exchange_and_sort_aggregate_without_python(spark):
    df = spark.range(0, 90, 1, 9).selectExpr("id AS doc_id", "string(id % 7) AS text")
    leaf_runs_df = exact_dedup._build_leaf_runs(exact_dedup._compute_digests(df))
    plan = get_final_plan(exact_dedup._merge_to_root(leaf_runs_df, n_runs=9, fan_in=3))
    assert plan.count("Exchange") == 1 + 2
    assert "SortAggregate" in plan and not any(
        operator in plan for operator in ("HashAggregate", "Python", "Arrow")
    )


def test_sha256_collision_alone_does_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: F.lit("00000000"))
    result_df = find_exact_duplicates(documents(spark, enumerate(["ab", "cd", "ab"])))
    assert collect_tuples(result_df, "doc_id", "keep_id") == [(0, 0), (1, 1), (2, 0)]


def test_raises_when_all_hashes_collide(spark, monkeypatch):
    constant_key = [F.lit(b"0000").alias(name) for name in exact_dedup._DEDUP_KEY]
    monkeypatch.setattr(exact_dedup, "_identity", lambda _: constant_key)
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(documents(spark, enumerate(["ab", "cd"])))


def test_deduplicates_edge_case_rows(spark):
    df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert collect_tuples(
        find_exact_duplicates(df).where("group_size > 1"),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (None, 5, 3, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (5, 5, 3, False),
        (5, 5, 3, True),
    ]
    expected = [
        row + tuple(CONFLICTING_COLUMNS)
        for index, row in enumerate(EDGE_CASE_ROWS)
        if index not in (1, 5, 7)
    ]
    assert collect_tuples(drop_exact_duplicates(df), "*") == sort_rows(expected)


@pytest.mark.parametrize("limit", [1, 0], ids=["filter", "shuffle"])
def test_result_is_unchanged_when_duplicates_exceed_broadcast_limit(spark, limit):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, limit)
    extra_rows = [(100 + i, f"text {i % 200}") for i in range(250)]
    df = with_conflicting_columns(documents(session, [*EDGE_CASE_ROWS, *extra_rows]))
    expected = [
        row for index, row in enumerate(EDGE_CASE_ROWS) if index not in (1, 5, 7)
    ] + extra_rows[:200]
    assert collect_tuples(drop_exact_duplicates(df), "*") == sort_rows(
        [row + tuple(CONFLICTING_COLUMNS) for row in expected]
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
