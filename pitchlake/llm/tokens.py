"""Encode documents to token ids and decode them back, in a single pass without a shuffle.

`ids` columns are binary: little-endian unsigned 32-bit integers, which Spark can hash, slice and concatenate
natively. Rows are processed independently, so null and duplicate `doc_id`s pass through. Null text is treated
as empty, other columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchlake.llm.bpe import ID_TYPE, decode, encode
from pitchlake.llm.columns import sanitize_text
from pitchlake.llm.ragged import (
    iter_bounded_batches,
    from_binary,
    positions_in_rows,
    to_binary,
)
from pitchlake.llm.vocabulary import Vocabulary

CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Bytes of text encoded per batch. BPE merges run once per distinct word in a batch and use about 20x as much memory.
_BATCH_BYTES = 3 << 20


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        documents["doc_id"].cast("long"), sanitize_text().alias("text")
    )


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_tokens` and `ids`.

    `with_decoded` adds a `decoded` text column for checking the round trip. Special tokens that appear literally
    in the text are encoded as their own ids, and none are added.
    """

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, "text", _BATCH_BYTES):
            ids, offsets = encode(batch["text"].to_pylist(), vocabulary)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": pack_token_ids(ids, offsets),
            }
            if with_decoded:
                columns["decoded"] = pa.array(
                    decode(ids, offsets, vocabulary), pa.string()
                )
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, n_tokens long, ids binary" + ", decoded string" * with_decoded
    )
    return select_id_and_text(documents).mapInArrow(encode_partition, schema)


def decode_documents(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` with `bpe.decode`, returning `doc_id` and `text`. Null `ids` decode to empty text."""

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, "ids", _BATCH_BYTES):
            texts = decode(*from_binary(batch["ids"], ID_TYPE), vocabulary)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            )

    return df.select(df["doc_id"].cast("long"), "ids").mapInArrow(
        decode_partition, "doc_id long, text string"
    )


def tokenize_into_chunks(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into chunks of `capacity` tokens; the last may be shorter.

    Each row has `doc_id`, `piece` (the zero-based chunk index), `start` (the token offset within the document),
    `length` and `ids`. An empty document produces one chunk containing only `end_id`.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    return select_id_and_text(documents).mapInArrow(
        lambda batches: iter_chunk_batches(batches, vocabulary, capacity, end_id),
        CHUNK_SCHEMA,
    )


def iter_chunk_batches(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize and chunk the batches of one partition, as described in `tokenize_into_chunks`."""
    for batch in iter_bounded_batches(batches, "text", _BATCH_BYTES):
        ids, offsets = encode(batch["text"].to_pylist(), vocabulary, end_id)
        n_chunks = -(-np.diff(offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_chunks)
        chunk_indices = positions_in_rows(n_chunks)
        chunk_offsets = np.append(
            offsets[doc_indices] + chunk_indices * capacity, len(ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(chunk_offsets),
                "ids": pack_token_ids(ids, chunk_offsets),
            }
        )


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary(ids.astype(ID_TYPE, copy=False), offsets).cast(pa.binary())
