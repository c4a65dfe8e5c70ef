"""Train a toxicity classifier and use it to filter documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.llm.classifier import DEFAULT_THRESHOLD, SampleConfig, SubwordClassifier
from pitchlake.llm.subwords import SGDConfig, FeatureConfig

# Uppercased, inflected or misspelled variants of an insult share most of these n-grams, so their embeddings are close.
FEATURE_CONFIG = FeatureConfig(
    char_ngrams=(3, 4, 5, 6), word_pairs=False, fold=True, padding=600
)

# Non-toxic words keep a zero embedding. They still count in the average, so a lot of clean text dilutes an insult.
OPTIMIZER_CONFIG = SGDConfig(one_sided=True)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_config: SampleConfig = SampleConfig(),
    sgd_config: SGDConfig = OPTIMIZER_CONFIG,
) -> SubwordClassifier:
    """Fit a classifier for `labels.toxic` (1 is toxic) on hashed words and character n-grams, without a blocklist.

    See `SubwordClassifier` for how edge cases are handled in fitting and scoring.
    """
    return SubwordClassifier.fit(
        documents, labels, "toxic", FEATURE_CONFIG, sample_config, sgd_config
    )


def drop_toxic(
    documents: DataFrame, model: SubwordClassifier, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged and without a shuffle. Duplicates get the same score."""
    return documents.where(model.score(documents.sparkSession) < threshold)
