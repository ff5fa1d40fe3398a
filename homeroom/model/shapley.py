"""Exact Shapley values and interaction indices of a tree ensemble, for a batch of students.

The value of a feature subset is the model's output when splits on those features follow the
student's values and all other splits average their branches, weighted by training row count
(Lundberg, Erion and Lee, "Consistent Individualized Feature Attribution for Tree Ensembles", 2018).

Each leaf contributes its value times one factor per feature on its path. For a feature in the
subset the factor is ``indicator``: 1 if the student satisfies its splits and 0 otherwise. For any
other feature it is ``cover``, the fraction of training rows that satisfy its splits. By Owen's
multilinear extension, this product's contribution to a group of features is

    value * prod(indicator - cover over the group)
          * integral over t from 0 to 1 of prod(cover + t * (indicator - cover) over the others).

The contribution depends on a student only through the indicators of the path's few features, so it
is precomputed in a lookup table once per leaf. Students who take the same branch at every split of
a tree get identical contributions, so the batch is deduplicated by split decisions before the
leaves are evaluated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from homeroom.model.trees import Node

# Maps each feature on the path to a node to its cover fraction and per-student indicator.
Path = dict[int, tuple[float, np.ndarray]]

# An int64 holds a student's current pattern ID plus the decision bits for this many more splits.
SPLITS_PER_BITMASK = 31


def shapley_indices(
    trees: Sequence[Node],
    batch: np.ndarray,
    group_size: int,
    tables: dict | None = None,
) -> np.ndarray:
    """Return Shapley indices of shape (feature groups, students), in ``combinations`` order.

    A ``group_size`` of 1 gives the Shapley values, and 2 gives the full interaction indices.
    If given, ``tables`` caches the leaf contribution tables for reuse across batches.
    """
    num_features, num_students = batch.shape
    row_by_group = {
        group: row
        for row, group in enumerate(combinations(range(num_features), group_size))
    }
    quadrature_rules = {
        width: _gauss_legendre_rule(width) for width in range(num_features + 1)
    }
    tables = {} if tables is None else tables
    indices = np.zeros((len(row_by_group), num_students))
    for tree in trees:
        unique_batch, pattern_ids = _deduplicate_by_splits(tree, batch)
        contributions = np.zeros((len(row_by_group), unique_batch.shape[1]))
        for value, path in _leaf_paths(tree, unique_batch, {}):
            if len(path) < group_size:
                continue
            path_features = sorted(path)
            bitmask = np.zeros(unique_batch.shape[1], dtype=np.uint16)
            for feature in reversed(path_features):
                bitmask += bitmask + path[feature][1]
            lookup_indices = bitmask.astype(np.intp)
            covers = tuple(path[feature][0] for feature in path_features)
            if (key := (group_size, covers)) not in tables:
                tables[key] = _credit_table(
                    np.array(covers), group_size, *quadrature_rules[len(path)]
                )
            for group, contribution in zip(
                combinations(path_features, group_size), value * tables[key]
            ):
                contributions[row_by_group[group]] += contribution.take(lookup_indices)
        indices += contributions.take(pattern_ids, axis=1)
    return indices


def _deduplicate_by_splits(
    tree: Node, batch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch deduplicated by split decisions, and each student's index into it."""
    splits = list(tree.splits())
    pattern_ids = np.zeros(batch.shape[1], dtype=np.int64)
    unique_indices = pattern_ids[:1]
    for start in range(0, len(splits), SPLITS_PER_BITMASK):
        for node in splits[start : start + SPLITS_PER_BITMASK]:
            pattern_ids = 2 * pattern_ids + node.goes_left(batch[node.feature])
        _, unique_indices, pattern_ids = np.unique(
            pattern_ids, return_index=True, return_inverse=True
        )
    return batch.take(unique_indices, axis=1), pattern_ids


def _leaf_paths(
    node: Node, batch: np.ndarray, path: Path
) -> Iterator[tuple[float, Path]]:
    """Yield each leaf's value and path, merging repeated splits on a feature into one factor."""
    if node.is_leaf:
        yield node.value, path
        return
    cover, indicator = path.get(node.feature, (1.0, True))
    goes_left = node.goes_left(batch[node.feature])
    for child, branch_mask in ((node.left, goes_left), (node.right, ~goes_left)):
        path_entry = (cover * child.rows / node.rows, indicator & branch_mask)
        yield from _leaf_paths(child, batch, path | {node.feature: path_entry})


def _credit_table(
    covers: np.ndarray, group_size: int, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each group's contribution from a leaf of value 1, for every indicator bitmask."""
    num_features = len(covers)
    indicators = np.arange(2**num_features) >> np.arange(num_features)[:, None] & 1
    deltas = (indicators - covers[:, None])[..., None]
    # Quadrature points lie strictly between 0 and 1, so factors are nonzero and safe to divide by.
    factors = covers[:, None, None] + deltas * points
    groups = np.array(list(combinations(range(num_features), group_size)))
    return (
        (deltas / factors)[groups].prod(axis=1) * factors.prod(axis=0) * weights
    ).sum(axis=-1)


def _gauss_legendre_rule(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points and weights on [0, 1], exact to polynomial degree ``width``."""
    points, weights = np.polynomial.legendre.leggauss(width // 2 + 1)
    return (points + 1) / 2, weights / 2
