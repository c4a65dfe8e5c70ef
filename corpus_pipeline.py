"""Filter, deduplicate and pack raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared directory> corpus_pipeline.py <data directory> <output directory>

The data directory contains `documents.parquet` and `labels.parquet`. Each stage's result is checkpointed to Parquet,
so losing an executor only reruns that executor's tasks for one stage. The last stage produces a packing plan that
assigns every document chunk a position. The `plan` and the `sequences` built from it go to the output directory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from pitchlake.llm.exact_dedup import drop_exact_duplicates
from pitchlake.llm.quality import drop_low_quality
from pitchlake.llm.queries import (
    build_packing_plan,
    build_sequences_from_plan,
    quality_model,
    read_corpus_table,
    toxicity_model,
)
from pitchlake.llm.simhash import drop_near_duplicates
from pitchlake.llm.toxicity import drop_toxic
from pitchlake.session import build_session, materialize, get_checkpoint_dir
from pitchlake.sources.filesystem import ManagedDirectory


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`. Null text is treated as empty.

    Scores are averaged over the full text, so a very long, otherwise clean document with a few insults is kept.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality by a model trained on the labels in `sf_dir`. Text is never truncated.

    Null or empty text has no features, so its score is just the model's bias term and it is usually kept.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep one row with the smallest id, even if that row is repeated.

    Texts are compared in full regardless of length, and null text is treated as empty.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per connected component of SimHash near-duplicates, even if it is repeated.

    All shingles are hashed regardless of text length, and texts with no words are duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row, including duplicate rows, a position in a sequence.

    Long texts are chunked without truncation, and null or empty text becomes a single end-of-document token.
    """
    return build_packing_plan(docs)


# Every stage but the last only filters rows and leaves all columns unchanged. Empty input produces empty output.
STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packing plan."""
    return _run_stages(spark, sf_dir)[-1]


def write_sequences(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the `plan` and the `sequences`. Each sequence row has 2048 token ids plus its documents and lengths."""
    filtered_docs, plan = _run_stages(spark, data_dir)
    plan.write.parquet(f"{output_dir}/plan")
    build_sequences_from_plan(filtered_docs, plan).write.parquet(
        f"{output_dir}/sequences"
    )


def _run_stages(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run all stages and return the last one's input and output. Earlier checkpoints are deleted once consumed."""
    input_df = output_df = read_corpus_table(spark, data_dir, "documents")
    checkpoint_dirs: list[ManagedDirectory] = []
    for _, stage in STAGES:
        if len(checkpoint_dirs) > 1:
            checkpoint_dirs.pop(0).remove()
        checkpoint_dirs.append(ManagedDirectory(spark, get_checkpoint_dir(spark)))
        input_df = output_df
        output_df = materialize(
            stage(spark, output_df, data_dir), checkpoint_dirs[-1].path
        )
    return input_df, output_df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    write_sequences(build_session(), arguments.data_dir, arguments.output)
