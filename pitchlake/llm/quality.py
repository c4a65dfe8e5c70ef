"""Text quality classifier for filtering training data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchlake.llm.classifier import DEFAULT_THRESHOLD, SampleConfig, SubwordClassifier
from pitchlake.llm.subwords import SGDConfig, FeatureConfig

# Casing, symbols and word order all signal low quality, so skip normalization and include word bigrams.
FEATURES = FeatureConfig(char_ngrams=(2, 3, 4), word_pairs=True, fold=False, padding=30)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    sampling: SampleConfig = SampleConfig(),
    sgd: SGDConfig = SGDConfig(),
) -> SubwordClassifier:
    """Fit a classifier for `labels.quality` (1 is good) on embeddings of hashed words, bigrams and character n-grams.

    See `SubwordClassifier` for how edge cases are handled during training and scoring.
    """
    return SubwordClassifier.fit(documents, labels, "quality", FEATURES, sampling, sgd)


def drop_low_quality(
    documents: DataFrame, model: SubwordClassifier, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows scoring at least `threshold`, unchanged and without a shuffle. Duplicates score the same."""
    return documents.where(model.score(documents.sparkSession) >= threshold)
