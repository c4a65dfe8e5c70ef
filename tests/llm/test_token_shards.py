from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from pitchlake.llm import queries
from pitchlake.llm.queries import BYTE_VOCABULARY
from pitchlake.llm.token_shards import read_segments, write_token_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_contiguous,
    documents,
    expected_chunks,
    vocabulary,
    with_conflicting_columns,
)
from tests.support.rows import settings, collect_tuples

EOS_TOKEN_ID = 50256
CHUNK_COLUMNS = "doc_id", "piece", "start", "length", "ids"


def test_shard_files_contain_token_ids_sequence_lengths_and_positions(spark, tmp_path):
    df = documents(spark, [(7, "a b c d e f g"), (8, "a"), (9, "a b")], partitions=1)
    write_token_shards(
        df, str(tmp_path / "a b"), vocabulary(BYTE_VOCABULARY), EOS_TOKEN_ID, capacity=5
    )
    (ids_path,), (segments_path,) = (
        list(tmp_path.glob(f"*/*.{suffix}")) for suffix in ("ids.npy", "segments.npz")
    )
    ids = np.load(ids_path, mmap_mode="r")
    arrays = {name: array.tolist() for name, array in np.load(segments_path).items()}
    assert ids.dtype == np.uint16
    assert ids.tolist() == [
        [64, 275, 269, 288, 304],
        [277, 308, EOS_TOKEN_ID, EOS_TOKEN_ID, EOS_TOKEN_ID],
        [64, 275, EOS_TOKEN_ID, 64, EOS_TOKEN_ID],
    ]
    assert arrays["position_ids"] == [[0, 1, 2, 3, 4], [0, 1, 2, 0, 0], [0, 1, 2, 0, 1]]
    assert (arrays["cu_seqlens"], arrays["row_offsets"]) == (
        [0, 5, 0, 3, 0, 3, 5],
        [0, 2, 4, 7],
    )
    assert (arrays["doc_id"], arrays["start"]) == ([7, 7, 9, 8], [0, 5, 0, 0])
    with pytest.raises(AnalysisException):
        write_token_shards(
            df, str(tmp_path / "a b"), vocabulary(BYTE_VOCABULARY), EOS_TOKEN_ID
        )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_token_ids_round_trip_across_multiple_shards(spark, tmp_path, rows):
    df = with_conflicting_columns(documents(spark, rows))
    manifest = write_token_shards(
        df,
        str(tmp_path),
        vocabulary(BYTE_VOCABULARY),
        EOS_TOKEN_ID,
        300,
        shard_tokens=30_000,
    )
    segments = read_segments(manifest)
    assert collect_tuples(segments, *CHUNK_COLUMNS) == expected_chunks(
        BYTE_VOCABULARY, rows, 300, EOS_TOKEN_ID
    )
    assert_contiguous(
        collect_tuples(segments, "shard || '/' || row", "offset", "length"), 300
    )
    assert all(
        n_tokens < 30_300 for (n_tokens,) in collect_tuples(manifest, "n_tokens")
    )


def test_shards_from_failed_task_attempts_are_not_read(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost task, made up for the test")

    rows = [(doc_id, f"text {doc_id}") for doc_id in range(40)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        flaky_df = documents(spark, rows).mapInArrow(
            fail_first_attempt, "doc_id long, text string"
        )
        manifest = write_token_shards(
            flaky_df,
            str(tmp_path),
            vocabulary(BYTE_VOCABULARY),
            EOS_TOKEN_ID,
            8,
            shard_tokens=16,
        )
    assert collect_tuples(read_segments(manifest), *CHUNK_COLUMNS) == expected_chunks(
        BYTE_VOCABULARY, rows, 8, EOS_TOKEN_ID
    )


def test_writes_entire_corpus_with_low_padding_overhead(spark, corpus_dir, corpus):
    segments = queries.token_shard_segments(spark, corpus_dir)
    chunks = expected_chunks(BYTE_VOCABULARY, corpus, 2048, EOS_TOKEN_ID)
    assert collect_tuples(segments, *CHUNK_COLUMNS[:-1], "ids_crc32") == [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in chunks
    ]
    n_rows = assert_contiguous(
        collect_tuples(segments, "shard || '/' || row", "offset", "length"), 2048
    )
    assert n_rows <= 1 + 1.01 * sum(chunk[3] for chunk in chunks) / 2048
