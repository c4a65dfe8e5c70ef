from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from pitchlake.llm import queries
from pitchlake.llm.subwords import predict_probabilities
from pitchlake.session import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_contiguous,
    documents,
    expected_chunks,
    sort_rows,
    with_conflicting_columns,
)
from tests.support.rows import read_rows, collect_tuples


def test_pipeline_packs_clean_documents_once_and_drops_the_rest(
    spark, corpus_dir, corpus
):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    texts = dict(corpus)
    assert_contiguous(
        collect_tuples(packed_df, "sequence_id", "offset", "length"), 2048
    )
    retained_ids = {doc_id for (doc_id,) in collect_tuples(packed_df, "doc_id")}
    normalized_texts = {
        doc_id: re.sub(r"\s+", " ", text or "", flags=re.ASCII)
        for doc_id, text in texts.items()
    }
    retained_texts = {normalized_texts[doc_id] for doc_id in retained_ids}
    assert len(retained_texts) == len(retained_ids)

    labels = read_rows(corpus_dir, "labels")
    clean_retained = [
        normalized_texts[row["doc_id"]] in retained_texts
        for row in labels
        if row["quality"] and not row["toxic"]
    ]
    unwanted_retained = [
        row["doc_id"] in retained_ids
        for row in labels
        if row["toxic"] or not row["quality"]
    ]
    assert sum(clean_retained) >= 0.95 * len(clean_retained)
    assert sum(unwanted_retained) <= 0.1 * len(unwanted_retained)


def test_sequences_contain_token_ids_of_planned_documents(spark):
    docs_df = materialize(documents(spark, EDGE_CASE_ROWS))
    sequences = collect_tuples(
        queries.build_sequences_from_plan(docs_df, queries.build_packing_plan(docs_df)),
        "ids",
        "doc_ids",
        "lengths",
    )
    actual = []
    for ids, doc_ids, lengths in sequences:
        *chunks, padding = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths))
        assert len(ids) == 4 * 2048 and not padding.any()
        actual += [
            (doc_id, chunk.tobytes())
            for doc_id, chunk in zip(doc_ids, chunks, strict=True)
        ]
    expected = expected_chunks(queries.WORD_VOCABULARY, EDGE_CASE_ROWS, 2048, 0)
    assert sort_rows(actual) == sort_rows((chunk[0], chunk[-1]) for chunk in expected)


def expect_classifier_filter(fit_model, keeps_label: int):
    def expected_rows(spark, corpus_dir: str) -> list[tuple]:
        model = fit_model(spark, corpus_dir)
        scores = predict_probabilities(
            pa.array([text for _, text in EDGE_CASE_ROWS]),
            model.features,
            *model.weights.margins(),
        )
        return [
            row
            for row, score in zip(EDGE_CASE_ROWS, scores)
            if (score >= 0.3) == keeps_label
        ]

    return expected_rows


def expect_rows_dropped(*dropped_indices: int):
    return lambda *_: [
        row for index, row in enumerate(EDGE_CASE_ROWS) if index not in dropped_indices
    ]


EXPECTED_EDGE_CASE_ROWS = {
    "toxicity": expect_classifier_filter(queries.toxicity_model, keeps_label=0),
    "quality": expect_classifier_filter(queries.quality_model, keeps_label=1),
    "exact_dedup": expect_rows_dropped(1, 5, 7),
    "near_dedup": expect_rows_dropped(1, 2, 5, 7),
}


@pytest.mark.parametrize(("stage_name", "stage"), corpus_pipeline.STAGES[:-1])
def test_each_filter_stage_returns_expected_edge_case_rows_unchanged(
    spark, corpus_dir, stage_name, stage
):
    docs_df = materialize(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))
    filtered_df = stage(spark, docs_df, corpus_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_tuples(filtered_df, "*") == sort_rows(
        (*row, *CONFLICTING_COLUMNS)
        for row in EXPECTED_EDGE_CASE_ROWS[stage_name](spark, corpus_dir)
    )
    assert stage(spark, docs_df.limit(0), corpus_dir).isEmpty()


def test_final_stage_packs_all_edge_case_rows(spark, corpus_dir):
    docs_df, (_, stage) = (
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
        corpus_pipeline.STAGES[-1],
    )
    expected = [
        chunk[:4]
        for chunk in expected_chunks(queries.WORD_VOCABULARY, EDGE_CASE_ROWS, 2048, 0)
    ]
    assert (
        collect_tuples(
            stage(spark, docs_df, corpus_dir), "doc_id", "piece", "start", "length"
        )
        == expected
    )
    assert stage(spark, docs_df.limit(0), corpus_dir).isEmpty()
