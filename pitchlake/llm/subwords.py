"""A fastText-style classifier: averaged embeddings of hashed words and character n-grams, followed by a softmax.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (EACL 2017). This module implements
the numerical routines for a single batch of texts; `classifier.py` runs them on Spark.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchlake.llm.ragged import (
    iter_bounded_spans,
    from_binary,
    lengths_to_offsets,
    positions_in_rows,
    row_sums,
)

# Odd multipliers with good bit-mixing properties.
_SPREAD = np.uint32(0x9E3779B1)
_FINISH = np.uint32(0x85EBCA6B)

# Reserved buckets: an always-zero one for positions where no n-gram fits, and one for all repeated-word bigrams.
_NOTHING, _DOUBLED_WORD, _FIRST_HASHED = range(3)

# Step size parameters: the smoothing pseudo-count per bucket, and the log ratio below which a bucket is noise.
_PRIOR_SIGHTINGS, _CHANCE_LOG_RATIO = 20, 0.5

# The linear layer is updated at every step, so it uses a lower learning rate than the embeddings.
_LINEAR_LAYER_LR_SCALE = 0.1

# Size of a featurization batch, in characters.
_BAG_BATCH_CHARS = 1 << 16


@dataclass(frozen=True)
class FeatureConfig:
    """Settings for the features extracted from a text in addition to its words.

    `fold` lowercases words and strips their surrounding punctuation. `padding` is the number of zero vectors
    added to every average, so that a single unusual word cannot dominate the score of a short text.
    """

    char_ngrams: tuple[int, ...]
    word_pairs: bool
    fold: bool
    padding: int
    bucket_bits: int = 20


@dataclass(frozen=True)
class SGDConfig:
    """Stochastic gradient descent settings. Small samples get extra epochs to reach `min_steps`.

    `one_sided` learns only features that indicate label 1. Use it when some words are evidence for that label
    and none are evidence against it.
    """

    dimensions: int = 8
    epochs: int = 3
    min_steps: int = 5_000
    learning_rate: float = 1.0
    one_sided: bool = False
    seed: int = 0


class FeatureBag(NamedTuple):
    """The distinct hash buckets of a text, and the weight of each in its average embedding."""

    buckets: np.ndarray
    shares: np.ndarray

    def moving(self, step_sizes: np.ndarray) -> FeatureBag:
        """Return the bag without the buckets whose step size is zero, since their embeddings stay zero."""
        is_trainable = step_sizes[self.buckets] > 0
        return FeatureBag(self.buckets[is_trainable], self.shares[is_trainable])


class ModelWeights(NamedTuple):
    """An embedding per bucket, and the linear layer that maps their average to the logits of labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def margins(self) -> tuple[np.ndarray, float]:
        """Return each bucket's and the bias's contribution to logit 1 minus logit 0.

        These can be precomputed because averaging commutes with the linear layer.
        """
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0]), float(
            self.bias[1] - self.bias[0]
        )


def featurize_texts(
    texts: Sequence[str], config: FeatureConfig
) -> Iterator[FeatureBag]:
    for span in iter_bounded_spans(
        np.array([len(text) for text in texts]), _BAG_BATCH_CHARS
    ):
        words, offsets = _split_words(pa.array(texts[span], pa.large_string()))
        hashes, ngrams, char_offsets = _hash_words(words, config)
        word_buckets = [_hashes_to_buckets(hashes, config)]
        if config.word_pairs:
            word_buckets.append(_hash_bigrams(hashes, offsets, config))
        for start, end in pairwise(offsets):
            char_buckets = ngrams[:, char_offsets[start] : char_offsets[end]]
            all_buckets = np.concatenate(
                [*(buckets[start:end] for buckets in word_buckets), *char_buckets]
            )
            buckets, counts = np.unique(
                all_buckets[all_buckets != _NOTHING], return_counts=True
            )
            yield FeatureBag(
                buckets, (counts / (counts.sum() + config.padding)).astype(np.float32)
            )


def predict_probabilities(
    texts: pa.Array, config: FeatureConfig, margins: np.ndarray, bias: float
) -> np.ndarray:
    """Return the probability of label 1 for each full text. N-grams are hashed once per distinct word in the batch."""
    words, offsets = _split_words(texts)
    encoded = words.dictionary_encode()
    tokens = encoded.indices.to_numpy()
    hashes, ngrams, char_offsets = _hash_words(encoded.dictionary, config)
    word_margins = margins[_hashes_to_buckets(hashes, config)] + row_sums(
        margins.take(ngrams).sum(0), char_offsets
    )
    word_feature_counts = 1 + row_sums(np.count_nonzero(ngrams, axis=0), char_offsets)
    token_margins = word_margins[tokens].astype(np.float64)
    token_feature_counts = word_feature_counts[tokens]
    if config.word_pairs:
        bigrams = _hash_bigrams(hashes[tokens], offsets, config)
        token_margins += margins[bigrams]
        token_feature_counts += bigrams != _NOTHING
    feature_counts = np.maximum(
        row_sums(token_feature_counts, offsets) + config.padding, 1
    )
    return 0.5 + 0.5 * np.tanh(
        (row_sums(token_margins, offsets) / feature_counts + bias) / 2
    )


def train(
    texts: Sequence[str],
    labels: np.ndarray,
    config: FeatureConfig,
    sgd_config: SGDConfig,
) -> ModelWeights:
    """Train the embeddings and linear layer jointly, one text per step, decaying the learning rate linearly to zero.

    Updates are normalized, so a very short text changes the model no more than a long one.
    """
    # Unfiltered bags are ten times the size of their texts, so compute them twice instead of caching them.
    step_sizes = _compute_step_sizes(
        featurize_texts(texts, config), labels, config, sgd_config.one_sided
    )
    bags = [bag.moving(step_sizes) for bag in featurize_texts(texts, config)]
    step_sizes /= _estimate_update_scale(bags, labels, step_sizes)

    rng = np.random.default_rng(sgd_config.seed)
    embeddings = np.zeros((1 << config.bucket_bits, sgd_config.dimensions), np.float32)
    output = rng.normal(
        0, sgd_config.dimensions**-0.5, (sgd_config.dimensions, 2)
    ).astype(np.float32)
    bias = np.log(np.bincount(labels, minlength=2) + 1.0).astype(np.float32)

    epochs = max(sgd_config.epochs, -(-sgd_config.min_steps // max(len(bags), 1)))
    order = rng.permuted(np.tile(np.arange(len(bags)), (epochs, 1)), axis=1).ravel()
    for index, lr in zip(
        order, np.linspace(sgd_config.learning_rate, 0, len(order)).tolist()
    ):
        buckets, weights = bags[index]
        vectors = embeddings[buckets]
        average = weights @ vectors
        error = _softmax(average @ output + bias)
        error[labels[index]] -= 1
        steps = weights * step_sizes[buckets]
        embeddings[buckets] = vectors - np.outer(
            steps / max(steps @ weights, 1), output @ error * lr
        )
        output -= np.outer(
            average / max(average @ average, 1), error * lr * _LINEAR_LAYER_LR_SCALE
        )
        bias -= error * lr * _LINEAR_LAYER_LR_SCALE
    return ModelWeights(embeddings, output, bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def _compute_step_sizes(
    bags: Iterable[FeatureBag],
    labels: np.ndarray,
    config: FeatureConfig,
    one_sided: bool,
) -> np.ndarray:
    """Return a step size per bucket that grows with the log ratio of its frequencies under the two labels.

    Discriminative words contribute only a small part of a text's average, so with a uniform step size SGD would
    overfit each text's rare n-grams. The ratio is from Wang and Manning, "Baselines and Bigrams" (ACL 2012).
    This also performs feature selection: a bucket whose ratio could be noise gets a step size of zero, so its
    embedding stays zero.
    """
    counts = np.zeros((2, 1 << config.bucket_bits), np.float32)
    for (buckets, weights), label in zip(bags, labels):
        counts[label, buckets] += weights / weights.min(initial=1)
    totals = counts.sum(1, keepdims=True) + 1
    frequencies = (counts + _PRIOR_SIGHTINGS * totals / totals.sum()) / totals
    log_ratios = np.log(frequencies[1] / frequencies[0])
    return (
        np.maximum(
            (log_ratios if one_sided else np.abs(log_ratios)) - _CHANCE_LOG_RATIO, 0
        )
        ** 2
    )


def _estimate_update_scale(
    bags: Sequence[FeatureBag], labels: np.ndarray, step_sizes: np.ndarray
) -> float:
    """Estimate how much a unit step changes a text's average embedding, as the larger of the per-label medians."""
    magnitudes = np.array([step_sizes[bag.buckets] @ bag.shares**2 for bag in bags])
    return (
        max(
            (np.median(magnitudes[labels == label]) for label in np.unique(labels)),
            default=0.0,
        )
        or 1.0
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def _hash_words(
    words: pa.Array, config: FeatureConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes, the character n-gram buckets, and each word's character offsets.

    The bucket matrix has one row per n-gram length and one column per starting character.
    """
    if config.fold:
        words = pc.ascii_trim(pc.utf8_lower(words), string.punctuation)
    space, separator = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    padded = pc.binary_join_element_wise(space, words, space, separator)
    lengths = pc.utf8_length(padded).to_numpy()
    code_points = np.frombuffer(
        from_binary(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    positions = positions_in_rows(lengths)
    offsets = lengths_to_offsets(lengths)
    remaining_chars = np.repeat(lengths, lengths) - positions

    rolling_hash = np.ones_like(code_points)
    ngrams = []
    for length in range(1, max(config.char_ngrams) + 1):
        rolling_hash = rolling_hash * _SPREAD + np.roll(code_points, 1 - length)
        if length in config.char_ngrams:
            ngrams.append(
                _hashes_to_buckets(rolling_hash, config) * (remaining_chars >= length)
            )
    hashes = row_sums(
        _mix_hashes(code_points * _SPREAD + positions.astype(np.uint32)), offsets
    )
    return hashes, np.stack(ngrams), offsets


def _hash_bigrams(
    hashes: np.ndarray, offsets: np.ndarray, config: FeatureConfig
) -> np.ndarray:
    """Return the bucket of the bigram formed by each word and the previous word in the same text."""
    previous = np.roll(hashes, 1)
    bigrams = _hashes_to_buckets(previous * _SPREAD + hashes, config)
    bigrams[previous == hashes] = _DOUBLED_WORD
    bigrams[offsets[offsets < len(hashes)]] = _NOTHING
    return bigrams


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> 15)) * _FINISH
    return (hashes ^ (hashes >> 13)) * _SPREAD


def _hashes_to_buckets(hashes: np.ndarray, config: FeatureConfig) -> np.ndarray:
    return np.maximum(_mix_hashes(hashes) >> (32 - config.bucket_bits), _FIRST_HASHED)
