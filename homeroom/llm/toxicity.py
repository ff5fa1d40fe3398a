"""Toxicity classification using averaged subword embeddings and a linear softmax layer.

A word vector is the sum of the embeddings of the word and its character n-grams, and a text vector
is the mean of its word vectors (Joulin et al., "Bag of Tricks for Efficient Text Classification",
2017). This handles misspellings not seen in training, since they share most of their n-grams with
the intended word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from homeroom.llm.batches import (
    iter_chunk_slices,
    sizes_to_offsets,
    sanitize_text,
    sizes_to_parent_indices,
    apply_chunked_udf,
    concat_ranges,
    release_memory,
)
from homeroom.llm.fitting import (
    Adagrad,
    SampleLimits,
    fit_on_executor,
    sample_labelled_texts,
    sigmoid,
)
from homeroom.llm.words import TokenizedTexts, hash_strings, rolling_hashes, mix_hashes

NUM_BUCKETS = 1 << 20
NGRAM_LENGTHS = (3, 4, 5, 6)

# Texts with at least this score are rejected.
TOXICITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. ``sparsity`` shrinks uninformative n-gram embeddings to zero."""

    sample: SampleLimits = SampleLimits()
    dimensions: int = 8
    steps: int = 120
    embedding_rate: float = 5.0
    softmax_rate: float = 0.02
    damping: float = 3e-4
    sparsity: float = 3e-6
    seed: int = 0


class SubwordBags(NamedTuple):
    """Hashed subword features for a chunk of texts.

    ``buckets`` holds the bucket ids of each distinct word, in runs of length ``sizes``. ``words``
    holds the word codes of each text, in runs of length ``counts``.
    """

    buckets: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordBags:
        """Build subword bags from full texts, ignoring case and punctuation."""
        words = TokenizedTexts.normalized(texts)
        padded_words = [f"<{word}>" for word in words.vocabulary.to_pylist()]
        word_lengths = np.fromiter(map(len, padded_words), np.int64, len(padded_words))
        code_points = np.frombuffer(
            "".join(padded_words).encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        ngram_counts = {
            length: np.maximum(word_lengths - length + 1, 0) for length in NGRAM_LENGTHS
        }
        sizes = 1 + sum(ngram_counts.values())
        buckets = np.empty(sizes.sum(), np.int32)
        write_offsets = sizes_to_offsets(sizes)[:-1] + 1
        buckets[write_offsets - 1] = hash_strings(words.vocabulary) % NUM_BUCKETS
        for length, counts in ngram_counts.items():
            starts = concat_ranges(sizes_to_offsets(word_lengths)[:-1], counts)
            hashes = mix_hashes(rolling_hashes(code_points, length)[starts])
            buckets[concat_ranges(write_offsets, counts)] = hashes % NUM_BUCKETS
            write_offsets += counts
        return cls(buckets, sizes, words.codes, words.counts)

    def average(self, per_bucket: np.ndarray) -> np.ndarray:
        """Sum the bucket values for each word, then average over the words of each text."""
        per_word = np.add.reduceat(
            per_bucket[self.buckets], sizes_to_offsets(self.sizes)[:-1]
        )
        totals = np.bincount(
            sizes_to_parent_indices(self.counts), per_word[self.words], len(self.counts)
        )
        return totals / np.maximum(self.counts, 1)

    def spread(self, text_grads: np.ndarray) -> np.ndarray:
        """Backpropagate gradients from texts to buckets (the transpose of ``average``)."""
        word_grads = np.repeat(text_grads / np.maximum(self.counts, 1), self.counts)
        return np.bincount(
            self.buckets, np.repeat(np.bincount(self.words, word_grads), self.sizes)
        )


@dataclass
class ToxicityModel:
    """Per-bucket embeddings and softmax weights for the clean and toxic classes."""

    embeddings: np.ndarray
    softmax: np.ndarray
    bias: float

    @property
    def direction(self) -> np.ndarray:
        """The difference between the class weights, which fully determines a two-class softmax."""
        return self.softmax[1] - self.softmax[0]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic, or 0 if it is null or has no words.

        Averaging and the softmax weights are both linear, so tasks receive one precomputed scalar
        per bucket instead of its embedding.
        """
        bucket_weights = self.embeddings @ self.direction
        bias = self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            bags = SubwordBags.of(texts)
            return pa.array(
                sigmoid(bags.average(bucket_weights) + bias) * (bags.counts > 0)
            )

        return apply_chunked_udf(predict_proba, sanitize_text(text), "double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a classifier for ``labels.toxic`` (0 or 1) on a bounded sample of labelled ``docs``.

    Text is the only input feature. If either class is missing, as with empty tables, every text
    with words gets the same score: near 1 if all examples are toxic, and near 0 otherwise.
    """
    sample = sample_labelled_texts(docs, labels, "toxic", settings.sample)
    return ToxicityModel(**fit_on_executor(sample, partial(train, settings=settings)))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score each ``text`` independently and keep rows below ``threshold``, with all columns."""
    return docs.filter(model.score("text") < threshold)


def train(
    texts: pa.Array, labels: np.ndarray, settings: ToxicityTrainingConfig
) -> ToxicityModel:
    """Jointly train embeddings and softmax weights with cross-entropy loss, one chunk per step."""
    targets = (labels > 0).astype(float)
    softmax = np.random.default_rng(settings.seed).normal(size=(2, settings.dimensions))
    softmax = (softmax / np.linalg.norm(softmax[1] - softmax[0])).astype(np.float32)
    toxic_rate = np.clip(targets.sum() / max(len(targets), 1), 1e-6, 1 - 1e-6)
    embeddings = np.zeros((NUM_BUCKETS, settings.dimensions), np.float32)
    model = ToxicityModel(
        embeddings, softmax, float(np.log(toxic_rate / (1 - toxic_rate)))
    )
    if len(set(targets)) < 2:
        return model

    batches = [
        (*_compact_buckets(SubwordBags.of(texts[rows])), targets[rows])
        for rows in iter_chunk_slices(texts)
    ]
    embedding_optimizer = Adagrad(
        NUM_BUCKETS, settings.embedding_rate, settings.damping
    )
    softmax_optimizer = Adagrad(
        settings.dimensions, settings.softmax_rate, settings.damping
    )
    for bucket_ids, bags, batch_targets in islice(cycle(batches), settings.steps):
        vectors = embeddings[bucket_ids]
        direction = model.direction
        margins = bags.average(vectors @ direction)
        model.bias = _refit_bias(margins, batch_targets, model.bias)
        errors = sigmoid(margins + model.bias) - batch_targets
        bucket_grads = bags.spread(
            (errors - errors.mean()) / len(batch_targets)
        ).astype(np.float32)

        direction_grad = bucket_grads @ vectors
        model.softmax += np.outer(
            (1, -1), softmax_optimizer.sizes(direction_grad) * direction_grad
        )
        # Scale the step size with the embedding norm, so that a few predictive n-grams outweigh
        # the many that correlate with the labels by chance.
        step_sizes = embedding_optimizer.sizes(bucket_grads, bucket_ids) * (
            1 + np.minimum(_l2_norms(vectors), 50) / 2
        )
        updated_vectors = vectors - np.outer(step_sizes * bucket_grads, direction)
        embeddings[bucket_ids] = _group_soft_threshold(
            updated_vectors, step_sizes * settings.sparsity
        )

    margins = [
        bags.average(embeddings[bucket_ids] @ model.direction)
        for bucket_ids, bags, _ in batches
    ]
    model.bias = _refit_bias(np.concatenate(margins), targets, model.bias)
    return model


def _compact_buckets(bags: SubwordBags) -> tuple[np.ndarray, SubwordBags]:
    """Return the used bucket ids and the bags reindexed into them, for caching during training."""
    in_use = np.bincount(bags.buckets) > 0
    dense_indices = np.cumsum(in_use, dtype=np.int32) - 1
    compact_bags = bags._replace(buckets=dense_indices[bags.buckets])
    release_memory()
    return np.flatnonzero(in_use), compact_bags


def _refit_bias(margins: np.ndarray, targets: np.ndarray, bias: float) -> float:
    """Calibrate the bias towards the observed toxic rate using damped Newton steps."""
    for _ in range(5):
        probs = sigmoid(margins + bias)
        bias -= float(
            np.clip((probs - targets).sum() / (probs @ (1 - probs) + 3), -1, 1)
        )
    return bias


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _group_soft_threshold(vectors: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Shrink each vector's norm by its threshold, clamping at zero (group lasso proximal step)."""
    norms = np.maximum(_l2_norms(vectors), 1e-12)
    return vectors * np.maximum(1 - thresholds / norms, 0)[:, None]
