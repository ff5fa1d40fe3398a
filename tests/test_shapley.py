"""Test Shapley values and interaction indices against brute force over all feature subsets."""

import json
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from homeroom.model import shapley
from homeroom.model.shapley import shapley_indices
from homeroom.model.trees import Node
from tests.brute_force import brute_force_shapley

FEATURE_COUNT = 6


def random_tree(rng, depth):
    """Build an unbalanced tree with repeated features; feature 0 is categorical, the last unused."""
    if depth == 0 or rng.random() < 0.15:
        return Node(rng.uniform(-1, 1), rng.choice([1, 20, 10_000]))
    left = random_tree(rng, depth - 1)
    right = random_tree(rng, depth - 1)
    feature = rng.randrange(FEATURE_COUNT - 1)
    split = (
        {"threshold": rng.randrange(5)}
        if feature
        else {"left_codes": rng.sample(range(5), 2)}
    )
    return Node(0.0, left.rows + right.rows, feature, left=left, right=right, **split)


@settings(max_examples=40, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    depth=st.integers(0, 7),
    group_size=st.sampled_from([1, 2]),
)
def test_shapley_indices_match_brute_force(seed, depth, group_size):
    rng = random.Random(seed)
    trees = [random_tree(rng, depth) for _ in range(3)]
    batch = (
        np.random.default_rng(seed).integers(0, 7, (FEATURE_COUNT, 25)).astype(float)
    )
    actual = shapley_indices(trees, batch, group_size)
    np.testing.assert_allclose(
        actual, brute_force_shapley(trees, batch, group_size), atol=1e-10
    )
    assert not actual[-1].any()
    if group_size == 1:
        delta_from_mean = sum(tree.predict(batch) - tree.mean() for tree in trees)
        np.testing.assert_allclose(actual.sum(axis=0), delta_from_mean, atol=1e-10)


def test_shapley_values_are_independent_of_other_samples_in_batch():
    trees = [random_tree(random.Random(seed), 5) for seed in range(5)]
    batch = np.random.default_rng(0).integers(0, 7, (FEATURE_COUNT, 100)).astype(float)
    single_sample_values = shapley_indices(trees, batch[:, 41:42], 1)
    assert (shapley_indices(trees, batch, 1)[:, 41:42] == single_sample_values).all()


def test_samples_with_identical_split_decisions_are_deduplicated(monkeypatch):
    tree = Node(0.0, 40, 1, threshold=49, left=Node(-1.0, 10), right=Node(1.0, 30))
    batch = np.tile(np.arange(100.0), (2, 1))
    leaf_paths = shapley._leaf_paths
    batch_sizes = set()

    def spy_leaf_paths(node, samples, path):
        batch_sizes.add(samples.shape[1])
        return leaf_paths(node, samples, path)

    monkeypatch.setattr(shapley, "_leaf_paths", spy_leaf_paths)
    assert shapley_indices([tree], batch, 1)[1].tolist() == [-1.5] * 50 + [0.5] * 50
    assert batch_sizes == {2}


def test_subsequent_batch_reuses_cached_credit_tables(monkeypatch):
    trees = [random_tree(random.Random(seed), 7) for seed in range(5)]
    cache = {}
    batch1, batch2 = (
        np.random.default_rng(0).integers(0, 7, (2, FEATURE_COUNT, 50)).astype(float)
    )
    shapley_indices(trees, batch1, 1, cache)
    monkeypatch.delattr(shapley, "_credit_table")
    actual = shapley_indices(trees, batch2, 1, cache)
    np.testing.assert_allclose(
        actual, brute_force_shapley(trees, batch2, 1), atol=1e-10
    )


def test_tree_json_round_trip():
    tree = random_tree(random.Random(3), 5)
    assert Node.from_dict(json.loads(json.dumps(tree.to_dict()))) == tree
