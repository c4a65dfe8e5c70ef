from __future__ import annotations

import hashlib
import json
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm import bpe, queries
from pitchlake.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from pitchlake.llm.tokens import (
    tokenize_into_chunks,
    decode_documents,
    encode_documents,
)
from pitchlake.llm.vocabulary import Vocabulary
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    token_ids_to_bytes,
    sort_rows,
    reference_token_ids,
    tokenizer,
    vocabulary,
)
from tests.support.rows import collect_tuples

parametrize_vocabularies = pytest.mark.parametrize(
    "name", [BYTE_VOCABULARY, WORD_VOCABULARY]
)

EDGE_CASE_FRAGMENTS = [
    *"aaAb'stdm12.! \t\n\x00\x1c\x85\u00a0\u2003²Σσİé\u0301漢\U0001f600",
    *["'re", "'ll", "'ve", "  ", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


def encode_texts(name: str, texts: list[str]) -> list[list[int]]:
    ids, offsets = bpe.encode(texts, vocabulary(name))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@parametrize_vocabularies
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.one_of(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), st.text()
        )
    )
)
def test_encode_matches_tokenizers_library(name, texts):
    assert encode_texts(name, texts) == [
        reference_token_ids(name, text) for text in texts
    ]


@parametrize_vocabularies
def test_splitting_and_lowercasing_match_reference_for_first_two_unicode_planes(name):
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[i : i + 16])
        for i in range(0, len(code_points), 16)
    ]
    assert encode_texts(name, texts) == [
        encoding.ids
        for encoding in tokenizer(name).encode_batch(texts, add_special_tokens=False)
    ]


@parametrize_vocabularies
def test_encode_handles_long_words_and_overlapping_pairs(name):
    texts = [
        "a" * 50_001,
        "=" * 999,
        " " * 300,
        "".join(Random(1).choices("etaoinsh", k=20_000)),
    ]
    assert encode_texts(name, texts) == [
        reference_token_ids(name, text) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 400), st.integers(50_200, 50_300))))
def test_decode_matches_tokenizers_library(ids):
    (text,) = bpe.decode(
        np.array(ids, bpe.ID_TYPE), np.array([0, len(ids)]), vocabulary(BYTE_VOCABULARY)
    )
    assert text == tokenizer(BYTE_VOCABULARY).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("step", ["normalizer", "merges"])
def test_load_rejects_unsupported_vocabulary(tmp_path, step):
    config = json.loads(tokenizer(BYTE_VOCABULARY).to_str())
    if step == "merges":
        config["model"]["merges"].reverse()
    else:
        config["normalizer"] = {"type": "NFKC"}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        Vocabulary.load("other.json", str(tmp_path))


def test_corpus_matches_reference_and_round_trips(spark, corpus_dir, corpus):
    def token_count_and_digests(text: str | None) -> tuple:
        ids = reference_token_ids(BYTE_VOCABULARY, text)
        return len(ids), *(
            hashlib.sha256(data).hexdigest()
            for data in (token_ids_to_bytes(ids), (text or "").encode())
        )

    expected = sorted(
        (doc_id, *token_count_and_digests(text)) for doc_id, text in corpus
    )
    assert collect_tuples(queries.token_round_trips(spark, corpus_dir), "*") == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_round_trip_and_chunk_losslessly(spark, rows):
    df = support.with_conflicting_columns(documents(spark, rows))
    decoded_df = decode_documents(
        encode_documents(df, vocabulary(BYTE_VOCABULARY)), vocabulary(BYTE_VOCABULARY)
    )
    assert collect_tuples(decoded_df, "*") == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    chunks_df = tokenize_into_chunks(
        df, vocabulary(WORD_VOCABULARY), capacity=37, end_id=0
    )
    assert collect_tuples(chunks_df, "*") == support.expected_chunks(
        WORD_VOCABULARY, rows, 37, 0
    )
