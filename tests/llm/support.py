"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchlake.llm.vocabulary import Vocabulary

_SYLLABLES = "ka lo mi ne su ta ri vo pe an el or un is ba de fu go".split()

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *"score predicted kept keep_id group_size text_hash digest run row n count fingerprint root".split(),
    *"component_id keeper piece ids length offset item document listed payload content refers_to a.b".split(),
]


def random_text(seed: int, n_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


# Null and blank texts, a very long text, a duplicate row, and duplicate or null ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, random_text(4, 70_000)),
    (5, random_text(5, 40)),
    (5, random_text(5, 40)),
    (5, random_text(6, 40)),
    (None, random_text(5, 40)),
    (None, random_text(7, 40)),
    (-(2**63), "Größe \U0001f600 漢字 \x00 e\u0301"),
    (2**63 - 1, "one"),
]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 2,
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def make_pages_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    url_expr = "'http://example.org/' || doc_id AS url"
    return documents(spark, rows).selectExpr(
        "doc_id AS page_id", url_expr, "text AS html"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as `collect_tuples`, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@cache
def vocabulary(name: str) -> Vocabulary:
    return Vocabulary.load(name)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def expected_chunks(
    name: str, rows: Iterable[tuple], capacity: int, end_id: int
) -> list[tuple]:
    """Return the expected `(doc_id, piece, start, length, ids)` rows, computed with the tokenizers library."""
    chunks = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(name, text), end_id]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append(
                (doc_id, chunk_index, start, len(chunk), token_ids_to_bytes(chunk))
            )
    return sort_rows(chunks)


def assert_contiguous(placements: Iterable[tuple], capacity: int) -> int:
    """Assert that `(sequence_id, offset, length)` rows are contiguous and within capacity; return the sequence count."""
    end_offsets: dict[object, int] = {}
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets.get(sequence_id, 0)
        end_offsets[sequence_id] = offset + length
    assert all(end <= capacity for end in end_offsets.values())
    return len(end_offsets)
