"""Queries that run each operator on its full table with production parameters, as functions of `(spark, data_dir)`.

`data_dir` contains `documents.parquet`, `labels.parquet` and `pages.parquet`. Vocabularies are read from
TOKENIZER_DIR, and output files are written to new directories under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.classifier import SubwordClassifier
from pitchlake.llm.exact_dedup import find_exact_duplicates
from pitchlake.llm.extraction import extract_main_text
from pitchlake.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from pitchlake.llm.packing import CAPACITY, assemble_sequences, pack_pieces
from pitchlake.llm.quality import fit_quality_classifier
from pitchlake.llm.simhash import find_near_duplicates
from pitchlake.llm.token_shards import read_segments, write_token_shards
from pitchlake.llm.tokens import tokenize_into_chunks, encode_documents
from pitchlake.llm.toxicity import fit_toxicity
from pitchlake.llm.vocabulary import Vocabulary
from pitchlake.llm.warc import (
    normalize_archives,
    read_index,
    read_records,
    write_archives,
)
from pitchlake.operators.joins import attach
from pitchlake.session import scratch_folder

# A lossless byte-level vocabulary and a lowercase word-level vocabulary.
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

# DuckDB SQL equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(normalized) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized FROM documents)
WINDOW same AS (PARTITION BY normalized)
"""

# (number of folds, index of the fold held out from training)
_QUALITY_FOLD, _TOXICITY_FOLD = (5, 0), (4, 2)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def quality_model(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    labels = read_corpus_table(spark, data_dir, "labels").where(
        ~_in_fold(*_QUALITY_FOLD)
    )
    return fit_quality_classifier(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    labels = read_corpus_table(spark, data_dir, "labels").where(
        ~_in_fold(*_TOXICITY_FOLD)
    )
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. 20% of the labels are `held_out` for evaluation."""
    scored = quality_model(spark, data_dir).classify(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id", _in_fold(*_QUALITY_FOLD).alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. 25% of the labels are `held_out` for evaluation."""
    scored = toxicity_model(spark, data_dir).classify(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id", _in_fold(*_TOXICITY_FOLD).alias("held_out"), "score", "predicted"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among those with the same text after whitespace normalization."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its connected component of near-duplicates."""
    clusters = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, removing menus, ads, comments and other boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def token_shard_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token id matrices, then read the files back and return one row per segment."""
    documents = read_corpus_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load(BYTE_VOCABULARY)
    end_id = vocabulary.special_ids["<|endoftext|>"]
    manifest = write_token_shards(
        documents, scratch_folder(spark, "shards"), vocabulary, end_id
    )
    return _with_checksum(read_segments(manifest))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with deduplicated payloads, make the archives seekable, and return their record metadata."""
    archives = write_archives(
        read_corpus_table(spark, data_dir, "pages"), scratch_folder(spark, "archives")
    )
    records = read_records(
        read_index(
            normalize_archives(archives, scratch_folder(spark, "seekable-archives"))
        )
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_documents(
        documents, Vocabulary.load(BYTE_VOCABULARY), with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and return the position of each piece."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a mix of 1.5x the corpus size, with at most two epochs.

    Source weights cycle through 5, 2 and 1.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = documents.select("doc_id", "source", word_count().alias("size"))
    mix = mix_sources(
        doc_sizes, assign_cyclic_weights(documents, (5, 2, 1)), budget=1.5, max_epochs=2
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Pack lowercase word tokens, ending each document with id 0. Each piece's ids are replaced by a checksum.

    Each piece also has its partition's `n_sequences` and `lower_bound`; their difference bounds the optimality gap.
    """
    return pack_pieces(
        _with_checksum(_tokenize_into_pieces(documents))
    ).with_certificates()


def build_sequences_from_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Assemble training sequences from `build_packing_plan` output. Fails if `documents` lacks a planned piece."""
    pieces = _tokenize_into_pieces(documents).withColumn("ids_crc32", F.crc32("ids"))
    join_keys = ["doc_id", "piece", "length", "ids_crc32"]
    plan_with_ids = attach(
        plan, pieces.select(*join_keys, "ids").dropDuplicates(join_keys), join_keys
    )
    missing_piece_error = F.raise_error("the plan has a piece that the documents lack")
    return assemble_sequences(
        plan_with_ids.withColumn("ids", F.coalesce("ids", missing_piece_error))
    )


def _tokenize_into_pieces(documents: DataFrame) -> DataFrame:
    return tokenize_into_chunks(
        documents, Vocabulary.load(WORD_VOCABULARY), CAPACITY, end_id=0
    )


def _with_checksum(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
