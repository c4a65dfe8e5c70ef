from __future__ import annotations

import re

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchlake.operators import joins
from pitchlake.operators.components import component_roots
from pitchlake.operators.joins import (
    attach,
    build_pushdown_filter,
    adaptive_semi_join,
    lookup,
    match_large,
)
from pitchlake.operators.propagation import TASK_GRAPH_SETTING, propagate
from pitchlake.operators.ranking import rank_by_count
from pitchlake.operators.rows import count_distinct_bitmap, get_last_rows
from pitchlake.operators.timeline import (
    HOT_GROUP_SETTING,
    Timeline,
    has_skewed_group,
    last_non_null,
    total,
    concat_preceding,
)
from pitchlake.operators.tranches import split_into_batches
from pitchlake.session import run_in_dependency_order
from tests.support.rows import (
    get_final_plan,
    count_scanned_rows,
    settings,
    collect_tuples,
)

hypothesis_settings = search(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def make_skewed_df(spark, n_rows: int):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, n_rows, 1, 8).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")


def test_get_last_rows_reduces_skewed_key_before_shuffle(spark):
    latest_df = get_last_rows(make_skewed_df(spark, 30), ["key"], ["id"])
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_final_plan(latest_df)
    )
    assert collect_tuples(latest_df.where("key = 0"), "id") == [(27,)]


@pytest.mark.parametrize("join", [lookup, match_large])
def test_join_with_own_aggregate_splits_skewed_partition(spark, join):
    df = make_skewed_df(spark, 60_000)
    cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, cluster_conf):
        assert "skew=true" in get_final_plan(
            join(df, df.groupBy("key").count(), key="key")
        )


def test_null_keys_match_in_attach_but_not_in_lookup(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",)], "key string")
    labels_df = spark.createDataFrame(
        [(None, "null"), ("", "empty")], "key string, label string"
    )
    assert collect_tuples(lookup(df, labels_df, key="key"), "*") == [
        (None, None),
        ("", "empty"),
        ("a", None),
    ]
    assert collect_tuples(attach(df, labels_df, ["key"]), "*") == [
        (None, "null"),
        ("", "empty"),
        ("a", None),
    ]


@pytest.mark.parametrize(
    ("n_listed", "stays_in_place"), [(2, True), (50, False), (98, True)]
)
def test_adaptive_semi_join_broadcasts_when_few_keys_are_matched_or_unmatched(
    spark, monkeypatch, n_listed, stays_in_place
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    monkeypatch.setattr(joins, "LISTED_KEYS", 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        matched_df = adaptive_semi_join(
            spark.range(100), spark.range(n_listed), "id", n_listed
        )
        assert ("BroadcastHashJoin" in get_final_plan(matched_df)) == stays_in_place
    assert collect_tuples(matched_df, "id") == [(row_id,) for row_id in range(n_listed)]


def test_skew_detection_requires_large_and_disproportionate_group(spark):
    assert has_skewed_group(make_skewed_df(spark, 300_000), ["key"])
    assert not has_skewed_group(make_skewed_df(spark, 3_000), ["key"])
    assert not has_skewed_group(spark.range(300_000), ["id"])
    assert not has_skewed_group(spark.range(0), ["id"])


def test_detects_skewed_null_key_among_many_small_groups(spark):
    assert has_skewed_group(
        spark.range(300_000).selectExpr("IF(id % 3 = 0, NULL, id) AS key"), ["key"]
    )


def test_configured_skew_threshold_applies_per_group(spark):
    with settings(spark, {HOT_GROUP_SETTING: 2}):
        assert not has_skewed_group(
            spark.range(3_000).selectExpr("id DIV 2 AS key"), ["key"]
        )
        assert has_skewed_group(
            spark.range(3_000).selectExpr("id DIV 3 AS key"), ["key"]
        )


def test_split_timeline_distributes_skewed_group_across_partitions(spark):
    timeline = Timeline.of(
        spark.range(80_000).withColumn("key", F.lit(0)), ["key"], ["id"], split=True
    )
    running_count_df = timeline.look_back(n_before=total(F.lit(1))).rows.withColumn(
        "task", F.spark_partition_id()
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_counts = collect_tuples(
            running_count_df.groupBy("task").agg(
                F.expr("count_if(n_before = id) AS n")
            ),
            "n",
        )
    assert sum(n for (n,) in partition_counts) == 80_000
    assert max(partition_counts) < (40_000,)


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, "a", "a", "a", "b"]), st.none() | st.integers(0, 9)
        ),
        min_size=25,
    )
)
@pytest.mark.parametrize("split", [False, True])
def test_timeline_look_back_matches_reference_implementation(spark, split, rows):
    indexed_rows = [(step, group, value) for step, (group, value) in enumerate(rows)]
    expected = []
    for step, group, _ in indexed_rows:
        preceding_values = [
            value
            for _, other_group, value in indexed_rows[:step]
            if other_group == group
        ]
        non_null_values = [value for value in preceding_values if value is not None]
        concatenated = "".join(
            "-" if value is None else str(value) for value in preceding_values[-4:]
        )
        expected.append(
            (
                step,
                non_null_values[-1] if non_null_values else None,
                sum(non_null_values),
                concatenated,
            )
        )

    value = F.col("value")
    timeline = Timeline.of(
        spark.createDataFrame(indexed_rows, "step int, key string, value int"),
        ["key"],
        ["step"],
        split,
    )
    result = timeline.look_back(
        a=last_non_null(value),
        b=total(value),
        c=concat_preceding(F.nvl(value.cast("string"), F.lit("-")), 4),
    )
    assert collect_tuples(result.rows, "step", "a", "b", "c") == expected


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(-5, 25), st.integers(-5, 25)), min_size=15, max_size=30
    )
)
def test_connected_components_match_reference_implementation(spark, edges):
    component_by_node = {}
    for edge in edges:
        merged = set().union(*(component_by_node.get(node, {node}) for node in edge))
        component_by_node |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        collect_tuples(
            component_roots(spark.createDataFrame(edges, "a long, b long")),
            "node",
            "root",
        )
        == expected
    )


def test_long_chain_forms_single_connected_component(spark):
    roots_df = component_roots(spark.range(500).selectExpr("id", "id + 1 AS next"))
    assert collect_tuples(roots_df, "node", "root") == [
        (node, 0) for node in range(1, 501)
    ]


@pytest.mark.parametrize("task_graph_rows", [0, 1, 100])
def test_single_task_and_distributed_propagation_match(spark, task_graph_rows):
    nodes = [
        (None, "a", 1.0, 0.0, 0.0),
        (None, "b", 0.0, 1.0, 0.5),
        ("lone", "a", 8.0, 0.0, 0.5),
    ]
    nodes = spark.createDataFrame(
        nodes, "graph string, node string, start double, base double, spread double"
    )
    edges = spark.createDataFrame(
        [(None, "a", "b", 2.0)],
        "graph string, source string, node string, weight double",
    )
    with settings(spark, {TASK_GRAPH_SETTING: task_graph_rows}):
        values = collect_tuples(
            propagate(nodes, edges, steps=2), "graph", "node", "value"
        )
    assert values == [(None, "a", 1.5), (None, "b", 2.5), ("lone", "a", 2.0)]


def test_ties_share_a_rank_and_leave_a_gap(spark):
    df = spark.createDataFrame(
        [(None, 5), (None, 5), (None, 1), ("a", 0)], "league string, points long"
    )
    ranked_df = rank_by_count(df, ["league"], "points", "place")
    assert collect_tuples(ranked_df, "*") == [
        (None, 1, 3),
        (None, 5, 1),
        (None, 5, 1),
        ("a", 0, 1),
    ]


def test_count_distinct_bitmap_is_exact_at_word_boundaries(spark):
    numbers = [-(2**31), -65, -64, -1, 0, 1, 63, 64, 127, 128, 2**31 - 1]
    df = spark.createDataFrame(
        [("a", number) for number in numbers * 2], "key string, number int"
    )
    assert collect_tuples(count_distinct_bitmap(df, ["key"], "number", "n"), "n") == [
        (len(numbers),)
    ]


@pytest.mark.parametrize(
    "ids",
    [[], [5, 5, 5], [2**62 + index // 2 for index in range(30)], [None, *range(30)]],
)
def test_batches_are_contiguous_and_preserve_all_rows(spark, ids):
    df = spark.createDataFrame(
        [(delivery_id,) for delivery_id in ids], "delivery_id long"
    )
    batches = [
        collect_tuples(batch["rows"], "delivery_id")
        for batch in split_into_batches({"rows": df}, 3)
    ]
    assert [delivery_id for batch in batches for (delivery_id,) in batch] == ids
    assert sum(len(set(batch)) for batch in batches) == len(set(ids))


@pytest.mark.parametrize(
    "key",
    [
        "id * 62710561 - 900000",
        "string(id * id * id)",
        "nullif(repeat('é', id % 9), 'é')",
    ],
)
@pytest.mark.parametrize("n_keys", [0, 300, 20_000])
def test_pushdown_filter_matches_all_keys(spark, key, n_keys):
    keys_df = spark.range(n_keys).selectExpr(f"{key} AS key")
    assert keys_df.where(build_pushdown_filter(keys_df, "key")).count() == n_keys


def test_adaptive_semi_join_skips_files_between_distant_delivery_ids(spark, tmp_path):
    spark.range(0, 1000, 1, 10).toDF("delivery_id").write.parquet(
        str(tmp_path / "archive")
    )
    keys_df = spark.range(0, 1000, 999).toDF("delivery_id")
    matched_df = adaptive_semi_join(
        spark.read.parquet(str(tmp_path / "archive")), keys_df, "delivery_id", 2
    )
    assert (
        collect_tuples(matched_df, "delivery_id"),
        count_scanned_rows(matched_df),
    ) == ([(0,), (999,)], 200)


def test_skips_action_when_dependency_fails(spark):
    executed = []
    actions = {
        "broken": lambda: 1 / 0,
        "child": lambda: executed.append("child"),
        "other": lambda: executed.append("other"),
    }
    with pytest.raises(ZeroDivisionError):
        run_in_dependency_order(spark, actions, after={"child": ["broken"]})
    assert executed == ["other"]
