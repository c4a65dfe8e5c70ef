"""Tests for the quality and toxicity classifiers. The low-quality and toxic examples here are synthetic."""

from __future__ import annotations

import re
import string
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pitchlake.llm import classifier, quality, queries, subwords, toxicity
from pitchlake.llm.classifier import SampleConfig
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support.rows import collect_dicts, get_final_plan, read_rows, collect_tuples

INSULTS = ["blockhead", "nincompoop", "scoundrel"]


def make_toxic_text(seed: int, insults: list[str]) -> str:
    words = random_text(seed, 100).split()
    for position in (10, 50, 90):
        words[position] = Random(seed + position).choice(insults)
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        (i, random_text(i, 100) if i % 4 else make_toxic_text(i, INSULTS))
        for i in range(100, 260)
    ]
    labels = [(i, int(i % 4 == 0)) for i, _ in texts] + [
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (999, 1),
        (100, 1),
    ]
    return (
        with_conflicting_columns(documents(spark, texts + EDGE_CASE_ROWS)),
        with_conflicting_columns(
            spark.createDataFrame(labels, "doc_id long, toxic int")
        ),
    )


@pytest.fixture(scope="module")
def model(training):
    return toxicity.fit_toxicity(*training)


@pytest.mark.parametrize(
    ("query", "label", "n_folds", "fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_predicts_held_out_labels(
    spark, corpus_dir, corpus, query, label, n_folds, fold
):
    predictions = {
        row["doc_id"]: row for row in collect_dicts(query(spark, corpus_dir))
    }
    assert sorted(predictions) == sorted(doc_id for doc_id, _ in corpus)
    for doc_id, row in predictions.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % n_folds == fold)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out = [
        row
        for row in read_rows(corpus_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    for value, min_recall in {0: 0.9, 1: 0.75}.items():
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]]["predicted"] == value
                    for row in held_out
                    if row[label] == value
                ]
            )
            >= min_recall
        )


@pytest.mark.parametrize(
    ("fit", "label", "n_folds", "fold"),
    [(queries.quality_model, "quality", 5, 0), (queries.toxicity_model, "toxic", 4, 2)],
)
def test_held_out_labels_do_not_leak_into_weights(
    spark, corpus_dir, tmp_path, fit, label, n_folds, fold
):
    labels = read_rows(corpus_dir, "labels")
    for row in labels:
        row[label] ^= zlib.crc32(str(row["doc_id"]).encode()) % n_folds == fold
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(Path(corpus_dir, "documents.parquet"))
    assert all(
        map(
            np.array_equal,
            fit(spark, corpus_dir).weights,
            fit(spark, str(tmp_path)).weights,
        )
    )


def reference_features(text: str, config: subwords.FeatureConfig) -> Counter:
    """Count the words, character n-grams and word pairs of a text without feature hashing."""
    words = [
        word.lower().strip(string.punctuation) if config.fold else word
        for word in text.split()
    ]
    counts = Counter(("word", word) for word in words)
    counts.update(
        f" {w} "[i : i + n]
        for w in words
        for n in config.char_ngrams
        for i in range(len(w) + 3 - n)
    )
    counts.update(
        ("pair", *(() if left == right else (left, right)))
        for left, right in pairwise(words)
        if config.word_pairs
    )
    return counts


@pytest.mark.parametrize("features", [quality.FEATURES, toxicity.FEATURE_CONFIG])
def test_feature_hashing_preserves_dot_products(features):
    texts = [
        "Größe GRÖSSE, größe!",
        "so so so big",
        "big so",
        "a \U0001f600 b b",
        "",
        random_text(1, 12),
        random_text(2, 12),
    ]
    feature_counts = [reference_features(text, features) for text in texts]
    unhashed = [
        {
            feature: n / (counts.total() + features.padding)
            for feature, n in counts.items()
        }
        for counts in feature_counts
    ]
    hashed = [dict(zip(*bag)) for bag in subwords.featurize_texts(texts, features)]

    def pairwise_dot_products(bags: list[dict]) -> list[float]:
        return [
            sum(value * right.get(feature, 0) for feature, value in left.items())
            for left in bags
            for right in bags
        ]

    assert pairwise_dot_products(hashed) == pytest.approx(
        pairwise_dot_products(unhashed), rel=1e-4
    )


def test_sgd_matches_numerical_gradient_reference():
    texts = ["good " * 90 + "day", "bad " * 90 + "day"]
    labels = np.array([1, 0])
    features = subwords.FeatureConfig((3,), False, False, 0, 10)
    sgd_config = subwords.SGDConfig(2, min_steps=6)
    bags = list(subwords.featurize_texts(texts, features))
    step_sizes = subwords._compute_step_sizes(bags, labels, features, False).astype(
        float
    )
    step_sizes /= subwords._estimate_update_scale(bags, labels, step_sizes)
    inputs = [np.bincount(bag.buckets, bag.shares, 1 << 10) for bag in bags]

    rng = np.random.default_rng(sgd_config.seed)
    embeddings = np.zeros((1 << 10, 2))
    output = rng.normal(0, 2**-0.5, (2, 2))
    bias = np.log([2.0, 2.0])
    order = rng.permuted(np.tile([0, 1], (3, 1)), axis=1).ravel()
    for index, learning_rate in zip(order, np.linspace(1, 0, 6)):
        hidden = inputs[index] @ embeddings
        params = np.concatenate([hidden, output.ravel(), bias])
        logits = np.array(
            [
                p[:2] @ p[2:6].reshape(2, 2) + p[6:]
                for p in [params, *(params + 1e-7 * np.eye(8))]
            ]
        )
        losses = np.log(np.exp(logits).sum(1)) - logits[:, labels[index]]
        scaled_gradient = learning_rate * (losses[1:] - losses[0]) / 1e-7
        steps = inputs[index] * step_sizes
        embeddings -= np.outer(steps, scaled_gradient[:2]) / max(
            steps @ inputs[index], 1
        )
        output -= 0.1 * scaled_gradient[2:6].reshape(2, 2) / max(hidden @ hidden, 1)
        bias -= 0.1 * scaled_gradient[6:]
    assert embeddings.any()
    for actual, expected in zip(
        subwords.train(texts, labels, features, sgd_config), (embeddings, output, bias)
    ):
        assert actual == pytest.approx(expected, abs=1e-4)


def test_drop_toxic_removes_unseen_misspellings_and_keeps_clean_texts(spark, model):
    misspelled = [
        (i, make_toxic_text(i, ["BLOCKHEEAD!!", "nincomp00p", "skoundrels,"]))
        for i in range(20)
    ]
    clean = [(i, random_text(i, 5 * i - 97)) for i in range(20, 60)]
    assert (
        collect_tuples(
            toxicity.drop_toxic(documents(spark, misspelled + clean), model),
            "doc_id",
            "text",
        )
        == clean
    )


def test_classify_does_not_truncate_long_texts(spark, model):
    clean = random_text(1, 50_000)
    rows = [(1, clean), (2, clean + " blockhead" * 3000)]
    assert collect_tuples(
        model.classify(documents(spark, rows)), "doc_id", "predicted"
    ) == [(1, 0), (2, 1)]


@pytest.mark.parametrize("features", [quality.FEATURES, toxicity.FEATURE_CONFIG])
def test_batch_scores_match_per_text_softmax(features):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(1 << features.bucket_bits, 4)).astype(np.float32)
    embeddings[0] = 0
    weights = subwords.ModelWeights(
        embeddings, rng.normal(size=(4, 2)), np.array([0.2, -0.1])
    )
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + ["so so  so", "so", "!!!", ""]
    bags = subwords.featurize_texts(texts, features)
    exp_logits = np.exp(
        [
            values @ embeddings[buckets] @ weights.output + weights.bias
            for buckets, values in bags
        ]
    )
    scores = subwords.predict_probabilities(
        pa.array(texts), features, *weights.margins()
    )
    assert scores == pytest.approx(exp_logits[:, 1] / exp_logits.sum(1), abs=1e-5)


def test_edge_case_rows_are_scored_and_filters_preserve_columns(spark, model):
    df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    scores = collect_tuples(model.classify(df), "text", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.3 for _, score in scores
    )
    assert len({score for text, score in scores if not (text or "").strip()}) == 1
    assert len(set(scores)) == len(dict(scores))
    assert collect_tuples(toxicity.drop_toxic(df, model), "*") == collect_tuples(
        df, "*"
    )
    assert collect_tuples(
        quality.drop_low_quality(df, model, threshold=0), "*"
    ) == collect_tuples(df, "*")
    assert quality.drop_low_quality(df, model).isEmpty()


def test_model_is_independent_of_partitioning(training, model):
    refitted_model = toxicity.fit_toxicity(*(df.repartition(7) for df in training))
    assert np.array_equal(refitted_model.weights.embeddings, model.weights.embeddings)


def test_training_sample_respects_row_and_byte_limits(training):
    row_limited_df = classifier._sample_training_examples(
        *training, "toxic", SampleConfig(per_label=5)
    )
    assert collect_tuples(row_limited_df.groupBy("label").count(), "*") == [
        (0, 5),
        (1, 5),
    ]
    byte_limited_df = classifier._sample_training_examples(
        *training, "toxic", SampleConfig(bytes_per_label=10_000)
    )
    sizes = collect_tuples(
        byte_limited_df.selectExpr("label", "octet_length(text) AS n")
        .groupBy("label")
        .sum("n"),
        "`sum(n)`",
    )
    assert len(sizes) == 2 and all(9_000 < size <= 10_000 for (size,) in sizes)


def test_byte_limit_is_applied_without_collecting_texts(training):
    plan = get_final_plan(
        classifier._sample_training_examples(*training, "toxic", SampleConfig())
    )
    top_k_outputs = re.findall(r"TakeOrderedAndProject.*output=(.*)", plan)
    assert top_k_outputs and not any("text#" in columns for columns in top_k_outputs)


def test_empty_training_set_scores_every_text_one_half(spark):
    empty_df = documents(spark, [])
    untrained_model = quality.fit_quality_classifier(
        empty_df, empty_df.selectExpr("doc_id", "1 AS quality")
    )
    assert untrained_model.classify(empty_df).isEmpty()
    assert set(
        collect_tuples(
            untrained_model.classify(documents(spark, EDGE_CASE_ROWS)), "score"
        )
    ) == {(0.5,)}


def test_single_class_model_always_predicts_that_class(spark):
    df = documents(spark, EDGE_CASE_ROWS)
    single_class_model = quality.fit_quality_classifier(
        df, df.selectExpr("doc_id", "0 AS quality")
    )
    assert quality.drop_low_quality(df, single_class_model).isEmpty()
