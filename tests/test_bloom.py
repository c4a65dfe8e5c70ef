"""Tests that Bloom filtering returns the same rows under every join strategy and shuffles few wide rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitchlake.operators.bloom import (
    BROADCAST_SETTING,
    KEYS_PER_BLOCK,
    filter_with_bloom,
    split_by_bloom_filter,
)
from pitchlake.session import materialize
from tests.support.event_log import measured
from tests.support.rows import get_final_plan


@pytest.mark.parametrize(
    "limit", [1_000, 2, 0], ids=["broadcast keys", "crowded filter", "shuffle"]
)
def test_handles_nulls_duplicates_and_column_name_collisions(spark, limit):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, limit)
    rows = [(n % 700 or None, ["a", "", None][n % 3], "x", "y") for n in range(3_000)]
    keys = {row[:2] for row in rows[:240]} | {(None, None), (9_999, "a")}
    input_df = session.createDataFrame(
        rows, "block long, row string, key_hash string, word_0 string"
    )
    keys_df = session.createDataFrame([*keys, (None, None)], "block long, row string")
    for how, keep_matches in {"left_semi": True, "left_anti": False}.items():
        result_df = filter_with_bloom(
            input_df, [F.col("block"), F.col("row")], keys_df, len(keys) + 1, how
        )
        assert result_df.dtypes == input_df.dtypes
        assert Counter(map(tuple, result_df.collect())) == Counter(
            row for row in rows if (row[:2] in keys) == keep_matches
        )


def test_keeps_all_keys_with_few_false_positives_and_no_shuffle_or_python_udf(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(200_000),
        [F.col("id")],
        spark.range(0, 200_000, 10),
        20_000 // KEYS_PER_BLOCK,
    )
    n_keys, n_candidates = candidates_df.agg(
        F.count_if(F.expr("id % 10 = 0")), F.count("*")
    ).first()
    assert n_keys == 20_000 and n_candidates < 20_000 + 400
    assert unmatched_df.count() == 200_000 - n_candidates
    plan = get_final_plan(candidates_df)
    assert not any(
        keyword in plan for keyword in ("hashpartitioning", "Python", "Arrow")
    )


def test_empty_filter_matches_no_rows(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(9), [F.col("id")], spark.range(0), 1
    )
    assert (candidates_df.count(), unmatched_df.count()) == (0, 9)


def test_key_type_mismatch_raises_type_error(spark):
    with pytest.raises(TypeError):
        split_by_bloom_filter(
            spark.range(9), [F.col("id").cast("int")], spark.range(3), 1
        )


@pytest.mark.parametrize(
    ("how", "n_found"), [("left_semi", 2_000), ("left_anti", 38_000)]
)
def test_shuffles_only_candidate_rows(spark, tmp_path, how, n_found):
    session, shuffle_bytes = spark.newSession(), {}
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    payload = (
        "concat("
        + ", ".join(f"sha2(string(id * 4 + {offset}), 512)" for offset in range(4))
        + ") AS payload"
    )
    wide_df = materialize(session.range(40_000).selectExpr("id", payload))
    keys_df = session.range(0, 40_000, 20)
    for limit in (0, 100):
        session.conf.set(BROADCAST_SETTING, limit)
        with measured(session, tmp_path) as metrics:
            result_df = filter_with_bloom(wide_df, [F.col("id")], keys_df, 2_000, how)
            assert result_df.agg(F.count("*"), F.max("payload")).first()[0] == n_found
        shuffle_bytes[limit] = metrics.bytes_shuffled
    assert 0 < shuffle_bytes[100] < shuffle_bytes[0] / 10
