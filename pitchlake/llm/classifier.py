"""Train a subword classifier on a bounded sample and score a full corpus in a single pass."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.llm.columns import sanitize_text
from pitchlake.llm.ragged import iter_bounded_spans
from pitchlake.llm.subwords import (
    SGDConfig,
    FeatureConfig,
    ModelWeights,
    predict_probabilities,
    train,
)
from pitchlake.session import materialize

# Minimum score for a text to be classified as label 1.
DEFAULT_THRESHOLD = 0.3

# Bytes of text per scoring batch. The n-grams use about 40 times as much memory as the text.
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class SampleConfig:
    """Training sample limits: at most `per_label` untruncated texts and `bytes_per_label` bytes per label.

    Texts are sampled by a hash of their id, so the sample is the same on any cluster. Texts larger than
    1/16 of the byte budget are skipped to leave room for others. These limits do not apply to scoring.
    """

    per_label: int = 2_000
    bytes_per_label: int = 8 << 20


@dataclass(frozen=True)
class SubwordClassifier:
    features: FeatureConfig
    weights: ModelWeights

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        labels_df: DataFrame,
        label_col: str,
        features: FeatureConfig,
        sample_config: SampleConfig,
        sgd_config: SGDConfig,
    ) -> SubwordClassifier:
        """Train on the texts in `documents_df` and the 0/1 column `label_col` of `labels_df`, joined on `doc_id`.

        Other labels, null labels and null ids are ignored, and examples are deduplicated. With no
        examples, every text scores 0.5; with only one class, every text is assigned that class.
        """
        examples = _sample_training_examples(
            documents_df, labels_df, label_col, sample_config
        ).collect()
        targets = np.array([example.label for example in examples], np.int64)
        return cls(
            features,
            train(
                [example.text for example in examples], targets, features, sgd_config
            ),
        )

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability of label 1 based only on the full text. Null and empty texts use only the bias."""
        features = self.features
        # The broadcast takes four bytes per hash bucket, regardless of corpus size.
        broadcast_margins = spark.sparkContext.broadcast(self.weights.margins())

        @F.arrow_udf("double")
        def subword_score(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for span in iter_bounded_spans(
                pc.binary_length(texts).to_numpy(), _BATCH_BYTES
            ):
                scores[span] = predict_probabilities(
                    texts[span], features, *broadcast_margins.value
                )
            return pa.array(scores)

        return subword_score(sanitize_text(text))

    def classify(
        self, documents_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Add or overwrite the `score` and `predicted` columns. `predicted` is 1 when `score >= threshold`."""
        scored_df = documents_df.withColumn(
            "score", self.score(documents_df.sparkSession)
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def _sample_training_examples(
    documents_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    sample_config: SampleConfig,
) -> DataFrame:
    """Return sampled `label` and `text` rows. Ids are sampled first, so only the sampled texts are shuffled."""
    matched_labels_df = labels_df.select(
        "doc_id", F.col(label_col).try_cast("int").alias("label")
    ).join(documents_df, "doc_id", "left_semi")
    sample_keys = F.xxhash64("doc_id"), "doc_id"
    negatives_df, positives_df = (
        matched_labels_df.distinct()
        .where(f"label = {value}")
        .orderBy(*sample_keys)
        .limit(sample_config.per_label)
        for value in "01"
    )
    texts_df = documents_df.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(negatives_df.union(positives_df)), "doc_id"
    )
    eligible_df = texts_df.withColumn("bytes", F.octet_length("text")).where(
        F.col("bytes") <= sample_config.bytes_per_label // 16
    )
    candidates_df = materialize(
        eligible_df.distinct().withColumn("text_hash", F.xxhash64("text"))
    )

    # The candidate texts may far exceed the byte budget, so apply it using their sizes without moving the text.
    sort_keys = *sample_keys, "text_hash", "label"
    sizes_df = (
        candidates_df.drop("text")
        .orderBy(*sort_keys)
        .limit(2 * sample_config.per_label)
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("label").orderBy(*sort_keys)
    )
    selected_df = sizes_df.withColumn("so_far", cumulative_bytes).where(
        F.col("so_far") <= sample_config.bytes_per_label
    )
    examples_df = candidates_df.join(
        F.broadcast(selected_df), ["doc_id", "text_hash", "label"], "left_semi"
    )
    return examples_df.orderBy(*sort_keys).select("label", "text")
