"""Brute-force reference implementations of the model math, written from the definitions."""

from itertools import combinations
from math import comb

import numpy as np


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def pairwise_roc_auc(predictions):
    """Return the fraction of (attrited, retained) pairs ranked correctly, counting ties as half."""
    probabilities = predictions.attrition_probability.values
    score_diffs = np.subtract.outer(
        probabilities[predictions.attrited], probabilities[~predictions.attrited]
    )
    return (np.sign(score_diffs).mean() + 1) / 2 if score_diffs.size else np.nan


def expected_tree_output(node, batch, known_features):
    """Return the tree's expected output for each student, conditioned on ``known_features``."""
    if node.is_leaf:
        return np.full(batch.shape[1], node.value)
    left = expected_tree_output(node.left, batch, known_features)
    right = expected_tree_output(node.right, batch, known_features)
    if node.feature not in known_features:
        return (left * node.left.rows + right * node.right.rows) / node.rows
    values = batch[node.feature]
    goes_left = (
        np.isin(values, node.left_codes)
        if node.left_codes
        else values <= node.threshold
    )
    return np.where(goes_left, left, right)


def brute_force_shapley(trees, batch, group_size):
    """Return each feature group's joint contribution, averaged within and then across subset sizes."""
    features = range(len(batch))
    subsets = (
        frozenset(s)
        for size in range(len(batch) + 1)
        for s in combinations(features, size)
    )
    subset_values = {
        subset: sum(expected_tree_output(tree, batch, subset) for tree in trees)
        for subset in subsets
    }
    num_other_features = len(batch) - group_size

    def weight(subset, group):
        return (
            (-1) ** len(group - subset)
            / (num_other_features + 1)
            / comb(num_other_features, len(subset - group))
        )

    groups = map(frozenset, combinations(features, group_size))
    return [
        sum(weight(subset, group) * subset_values[subset] for subset in subset_values)
        for group in groups
    ]


def standardize(df, reference):
    """Return z-scores of ``df`` relative to ``reference``, or 0 where a reference column is constant."""
    values, reference = (
        frame.astype("Float64").fillna(0).to_numpy(float) for frame in (df, reference)
    )
    std = np.where(np.ptp(reference, axis=0) > 0, reference.std(axis=0), np.inf)
    return (values - reference.mean(axis=0)) / std


def cox_gradient(features, duration, attrited, weights):
    """Compute the gradient of the penalized mean partial log-likelihood, one event at a time."""
    hazard = np.exp(features @ weights)
    risk_sets = [duration >= event_time for event_time in duration[attrited]]
    expected = sum(
        hazard[at_risk] @ features[at_risk] / hazard[at_risk].sum()
        for at_risk in risk_sets
    )
    return (features[attrited].sum(axis=0) - expected) / len(features) - 0.01 * weights
