"""A quality classifier using ordinal cumulative-link regression on hashed text features.

All grades share one weight vector, which gives each text a latent score. Ordered thresholds define
P(grade > k) = sigmoid(score - threshold[k]) (McCullagh, "Regression Models for Ordinal Data",
1980), so the cumulative probabilities are always monotonic in the grade.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from homeroom.llm.batches import (
    iter_chunk_slices,
    sanitize_text,
    sizes_to_parent_indices,
    apply_chunked_udf,
    run_start_mask,
)
from homeroom.llm.fitting import (
    Adagrad,
    SampleLimits,
    fit_on_executor,
    sample_labelled_texts,
    sigmoid,
)
from homeroom.llm.words import TokenizedTexts, hash_strings, rolling_hashes

NUM_BUCKETS = 1 << 18

# A word's shape is built by collapsing each run of these character classes to one symbol.
WORD_SHAPE_SYMBOLS = {r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{Lu}+": "A", r"\p{N}+": "0"}
SHAPE_SEED = 1

# A word is flagged if it starts an n-gram of this length that also occurs elsewhere in its text.
REPEAT_NGRAM_WORDS = 3


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Sample limits and hyperparameters for training the quality model."""

    sample: SampleLimits = SampleLimits()
    steps: int = 200
    weight_rate: float = 4.0
    threshold_rate: float = 0.3
    damping: float = 1e-3


class HashedTextFeatures(NamedTuple):
    """Hash buckets for each word in a chunk: the word itself, its shape and its repetition flag."""

    buckets: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedTextFeatures:
        """Extract features from full texts. Case and punctuation are kept as low-quality signals."""
        words = TokenizedTexts.split(texts)
        shapes = words.vocabulary
        for pattern, symbol in WORD_SHAPE_SYMBOLS.items():
            shapes = pc.replace_substring_regex(shapes, pattern, symbol)
        word_hashes = words.hashes()
        shape_hashes = hash_strings(shapes, SHAPE_SEED)[words.codes]
        features = np.stack(
            [word_hashes, shape_hashes, _flag_repeated_ngrams(words, word_hashes)]
        )
        return cls((features % np.uint64(NUM_BUCKETS)).astype(np.int32), words.counts)

    def merits(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's latent score: the mean of its words' summed feature weights."""
        word_scores = weights[self.buckets].sum(axis=0)
        totals = np.bincount(
            sizes_to_parent_indices(self.counts), word_scores, len(self.counts)
        )
        return totals / np.maximum(self.counts, 1)

    def spread(self, text_grads: np.ndarray) -> np.ndarray:
        """Backpropagate per-text gradients to the weights (the transpose of ``merits``)."""
        word_grads = np.repeat(text_grads / np.maximum(self.counts, 1), self.counts)
        return sum(
            np.bincount(buckets, word_grads, NUM_BUCKETS) for buckets in self.buckets
        )


@dataclass(frozen=True)
class QualityModel:
    """Shared ``weights``, ascending ``grades``, and the ``thresholds`` between adjacent grades."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def assess(self, text: Column | str, least_grade: int) -> Column:
        """Score the full text, returning a struct of ``expected_grade`` and ``tail_probability``.

        ``tail_probability`` is P(grade >= ``least_grade``). Null texts and texts without words get
        the lowest grade with probability 1.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            probs = self.grade_chances(texts)
            tail_probs = np.minimum(probs[:, self.grades >= least_grade].sum(axis=1), 1)
            names = ["expected_grade", "tail_probability"]
            return pa.StructArray.from_arrays([probs @ self.grades, tail_probs], names)

        result_type = "struct<expected_grade: double, tail_probability: double>"
        return apply_chunked_udf(score_batch, sanitize_text(text), result_type)

    def grade_chances(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        features = HashedTextFeatures.of(texts)
        scores = np.where(features.counts > 0, features.merits(self.weights), -np.inf)
        return np.diff(sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1)


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    settings: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit a model of the integer ``ratings.grade`` on a bounded sample of the rated ``docs``.

    A text counts once per distinct rating, and null ratings are ignored. If only one grade occurs,
    the model always predicts it; with no ratings, it always predicts grade 0.
    """
    sample = sample_labelled_texts(docs, ratings, "grade", settings.sample)
    return QualityModel(**fit_on_executor(sample, partial(train, settings=settings)))


def select_by_quality(
    docs: DataFrame, model: QualityModel, least_grade: int, confidence: float = 0.5
) -> DataFrame:
    """Keep rows, with all columns, whose ``text`` has P(grade >= ``least_grade``) >= ``confidence``."""
    return docs.filter(
        model.assess("text", least_grade)["tail_probability"] >= confidence
    )


def train(
    texts: pa.Array, ratings: np.ndarray, settings: QualityTrainingConfig
) -> QualityModel:
    """Maximize the likelihood of the ratings, using one mini-batch of texts per step."""
    grades, labels = np.unique(ratings if len(ratings) else [0], return_inverse=True)
    weights = np.zeros(NUM_BUCKETS)
    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    if len(grades) == 1:
        return QualityModel(weights, grades, thresholds)

    batches = [
        (HashedTextFeatures.of(texts[rows]), labels[rows])
        for rows in iter_chunk_slices(texts)
    ]
    # Mean-center the scores so that the thresholds alone act as the intercept. Otherwise, features
    # common to all texts would make the overall score level oscillate between steps.
    feature_means = sum(
        features.spread(np.ones(len(batch_labels)))
        for features, batch_labels in batches
    ) / len(labels)
    weight_optimizer = Adagrad(NUM_BUCKETS, settings.weight_rate, settings.damping)
    threshold_optimizer = Adagrad(
        len(thresholds), settings.threshold_rate, settings.damping
    )
    scale = len(batches) / len(labels)
    for features, batch_labels in islice(cycle(batches), settings.steps):
        score_grads, threshold_grads = loss_gradients(
            features.merits(weights) - feature_means @ weights, thresholds, batch_labels
        )
        weight_grads = scale * (
            features.spread(score_grads) - score_grads.sum() * feature_means
        )
        weights -= weight_optimizer.sizes(weight_grads) * weight_grads
        thresholds = np.sort(
            thresholds
            - threshold_optimizer.sizes(scale * threshold_grads)
            * scale
            * threshold_grads
        )
    return QualityModel(weights, grades, thresholds + feature_means @ weights)


def loss_gradients(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return gradients of the summed negative log-likelihood w.r.t. the scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_cdf = sigmoid(bounds[labels] - scores)
    upper_cdf = sigmoid(bounds[labels + 1] - scores)
    # The likelihood, upper_cdf - lower_cdf, equals upper_cdf * (1 - lower_cdf) * (1 - exp(-gap)).
    gap_term = 1 / np.expm1(np.clip(np.diff(bounds), 1e-6, 50))[labels]
    upper_grads = np.bincount(labels + 1, upper_cdf - 1 - gap_term, len(bounds))
    lower_grads = np.bincount(labels, lower_cdf + gap_term, len(bounds))
    return 1 - upper_cdf - lower_cdf, (upper_grads + lower_grads)[1:-1]


def _flag_repeated_ngrams(words: TokenizedTexts, word_hashes: np.ndarray) -> np.ndarray:
    """Return 1 for each word that starts an n-gram repeated within its text, and 0 otherwise."""
    starts, sizes = words.windows(REPEAT_NGRAM_WORDS)
    ngram_keys = rolling_hashes(word_hashes, REPEAT_NGRAM_WORDS)[
        starts
    ] + sizes_to_parent_indices(sizes).astype(np.uint64)
    order = np.argsort(ngram_keys)
    run_ids = np.cumsum(run_start_mask(ngram_keys[order]))
    flags = np.zeros_like(word_hashes)
    flags[starts[order]] = np.bincount(run_ids)[run_ids] > 1
    return flags
