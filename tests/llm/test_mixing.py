from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest

from pitchlake.llm import queries
from pitchlake.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from pitchlake.operators.timeline import HOT_GROUP_SETTING
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_conflicting_columns,
)
from tests.support.rows import collect_dicts, read_rows, settings, collect_tuples

SIZED = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Compute per-source targets by water-filling: repeatedly cap and redistribute the excess, in exact fractions."""
    targets = dict.fromkeys(sizes, Fraction(0))
    uncapped = {source for source in sizes if weights.get(source)}
    excess = Fraction(budget) * sum(sizes.values())
    while excess and uncapped:
        share_per_weight = excess / sum(
            Fraction(weights[source]) for source in uncapped
        )
        excess = 0
        for source in list(uncapped):
            targets[source] += share_per_weight * Fraction(weights[source])
            if (overflow := targets[source] - Fraction(max_epochs) * sizes[source]) > 0:
                targets[source], excess = targets[source] - overflow, excess + overflow
                uncapped.remove(source)
    return targets


def check_mix(
    rows: list[dict], weights: dict, budget: float, max_epochs: float
) -> dict:
    """Check the mix against the reference targets and return each source's relative error."""
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    targets = reference_targets(sizes, weights, budget, max_epochs)
    for row in rows:
        size = sizes[row["source"]]
        target = targets[row["source"]]
        assert (row["source_size"], row["target"]) == (
            size,
            pytest.approx(float(target), rel=1e-12),
        )
        assert row["taken"] == row["copies"] * row["size"]
        assert abs(row["copies"] - target / max(size, 1)) < 1
    errors = {source: abs(sampled_sizes[source] - targets[source]) for source in sizes}
    assert all(2 * error <= max_doc_sizes[source] for source, error in errors.items())
    return {source: error / max(targets[source], 1) for source, error in errors.items()}


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(1)
    sources = rng.choices(
        ["hot", "books", "code", "tiny", "unweighted", None],
        [60, 15, 12, 1, 4, 8],
        k=3_000,
    )
    return spark.createDataFrame(
        [
            (i, source, int(rng.lognormvariate(4, 1.2)))
            for i, source in enumerate(sources)
        ],
        SIZED,
    )


@pytest.mark.parametrize(
    ("budget", "max_epochs", "lot"), [(0.4, 1, 2_000), (1.5, 2.5, 10), (9, 3, 100)]
)
def test_sampled_sizes_approximate_water_filling_targets(
    spark, skewed, budget, max_epochs, lot
):
    weights = {
        "hot": 1.0,
        "books": 2.0,
        "code": 0.75,
        "tiny": 9.0,
        None: 3.0,
        "absent": 5.0,
    }
    mix = mix_sources(
        skewed,
        spark.createDataFrame(list(weights.items()), WEIGHTS),
        budget,
        max_epochs,
        0,
        lot,
    )
    assert (
        max(
            check_mix(
                collect_dicts(mix.documents), weights, budget, max_epochs
            ).values()
        )
        < 0.02
    )
    expected = [
        (doc_id, epoch)
        for doc_id, n in collect_tuples(mix.documents, "doc_id", "copies")
        for epoch in range(n)
    ]
    assert collect_tuples(mix.repeated(), "doc_id", "epoch") == expected


def test_sampling_depends_on_seed_but_not_partitioning(spark, skewed):
    def collect_copy_counts(df, seed: int) -> list[tuple]:
        weights_df = spark.createDataFrame([("hot", 1.0)], WEIGHTS)
        return collect_tuples(
            mix_sources(df, weights_df, 0.3, seed=seed, lot_documents=50).documents,
            "doc_id",
            "copies",
        )

    assert (
        collect_copy_counts(skewed.repartition(5), 1)
        == collect_copy_counts(skewed, 1)
        != collect_copy_counts(skewed, 2)
    )


@pytest.mark.parametrize("hot_rows", [1, 1_000])
def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark, hot_rows):
    sources = ["", "Z", "a", "é", "￿", "\U0001f600", None]
    with settings(spark, {HOT_GROUP_SETTING: hot_rows}):
        weights_df = assign_cyclic_weights(
            spark.createDataFrame(list(zip(sources[::-1] * 2)), "source string"),
            (5, 2, 1),
        )
        assert dict(collect_tuples(weights_df, "*")) == dict(
            zip(sources, cycle((5, 2, 1)))
        )


def test_sample_corpus_mix_meets_targets(spark, corpus_dir, corpus):
    rows = collect_dicts(queries.mixed_sources(spark, corpus_dir))
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: count_words(text) for doc_id, text in corpus
    }
    sources = sorted(
        {row["source"] for row in read_rows(corpus_dir, "documents")},
        key=lambda s: (s is None, s),
    )
    assert (
        max(check_mix(rows, dict(zip(sources, cycle((5, 2, 1)))), 1.5, 2).values())
        < 0.01
    )


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "size", word_count()
    )
    source_expr = "CASE WHEN doc_id IN (1, 2, 3) THEN 'blank' WHEN doc_id = 4 THEN 'long' END AS source"
    input_df = docs_df.selectExpr(
        "* EXCEPT (size)",
        source_expr,
        "IF(doc_id = 1, NULL, size) AS size",
        "'' AS taken",
        "1 AS lot",
    )
    weights_df = spark.createDataFrame(
        [("blank", 1.0), ("long", 700.0), (None, 1.0), (None, 1.0), (None, None)],
        WEIGHTS,
    )
    mixed_df = mix_sources(input_df, weights_df, 1.25, 2).documents
    check_mix(collect_dicts(mixed_df), {"blank": 1, "long": 700, None: 2}, 1.25, 2)
    assert collect_tuples(mixed_df, "doc_id", "text", "size") == sort_rows(
        (*row, count_words(row[1])) for row in EDGE_CASE_ROWS
    )
    assert set(
        collect_tuples(mixed_df, "lot", *(f"`{name}`" for name in CONFLICTING_COLUMNS))
    ) == {(1, *CONFLICTING_COLUMNS)}
    assert (
        mix_sources(input_df.limit(0), assign_cyclic_weights(input_df.limit(0), [1]))
        .repeated()
        .isEmpty()
    )
