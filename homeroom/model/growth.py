"""Grow a single tree from gradient histograms of the logistic loss.

Trees here split on bin indices. The bins of all features are concatenated along one axis, and a
histogram has three rows over it: gradient sums, Hessian sums and row counts. The sums are integers,
so they are exactly the same regardless of partitioning and row order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from homeroom.model.trees import Node

# Gradients and Hessians are multiplied by this factor and rounded to integers.
FIXED_POINT_SCALE = 1 << 24

# Where leavers are rare the loss is nearly flat and a full Newton step would overshoot, so steps
# are clipped to this many log-odds before the learning rate is applied.
MAX_DELTA_STEP = 2.0


class TrainingBlock(NamedTuple):
    """A block of training data: ``bins`` (one row per feature), labels and current log-odds."""

    bins: np.ndarray
    attrited: np.ndarray
    log_odds: np.ndarray

    def after(self, tree: Node) -> TrainingBlock:
        """Return a new block with the tree's predictions added to its log-odds."""
        return self._replace(log_odds=self.log_odds + tree.predict(self.bins))

    def histograms(
        self, tree: Node, leaves: Sequence[int], bin_counts: Sequence[int]
    ) -> np.ndarray:
        """Return a histogram for each of the given ``leaves``, indexed from left to right."""
        rows_by_leaf = [row_indices for _, row_indices in tree.route(self.bins)]
        return np.stack(
            [self._histogram(rows_by_leaf[leaf], bin_counts) for leaf in leaves]
        )

    def _histogram(self, students: np.ndarray, bin_counts: Sequence[int]) -> np.ndarray:
        probability = 1 / (1 + np.exp(-self.log_odds[students]))
        gradient = np.rint((probability - self.attrited[students]) * FIXED_POINT_SCALE)
        hessian = np.maximum(
            np.rint(probability * (1 - probability) * FIXED_POINT_SCALE), 1
        )
        feature_histograms = [
            [
                np.bincount(bins, weights, num_bins)
                for weights in (gradient, hessian, None)
            ]
            for bins, num_bins in zip(
                self.bins.take(students, axis=1).astype(np.intp), bin_counts
            )
        ]
        return np.hstack(feature_histograms).astype(np.int64)


# Takes a tree and leaf indices, and returns those leaves' histograms over the whole training set.
HistogramFn = Callable[[Node, Sequence[int]], np.ndarray]


class TreeGrower:
    """Grows a tree level-wise from histograms, with one pass over the training set per level."""

    def __init__(
        self,
        bin_counts: Sequence[int],
        categories: Sequence[int],
        learning_rate: float,
        max_leaves: int,
        min_leaf_rows: int,
    ):
        self._starts = np.cumsum([0, *bin_counts])
        self._feature_of_bin = np.repeat(np.arange(len(bin_counts)), bin_counts)
        self._categories = categories
        self._learning_rate = learning_rate
        self._max_leaves = max_leaves
        self._min_leaf_rows = max(min_leaf_rows, 1)

    def grow(self, histogram_fn: HistogramFn) -> Node:
        """Grow a tree up to the depth needed for ``max_leaves`` leaves.

        The last level keeps only the highest-gain splits that fit within the leaf limit.
        """
        histograms = list(histogram_fn(Node(0.0, 0), [0]))
        tree = self._leaf(self._totals(histograms[0]))
        for remaining_levels in reversed(range(math.ceil(math.log2(self._max_leaves)))):
            candidates = {
                leaf: self._best_split(hist) for leaf, hist in enumerate(histograms)
            }
            ranked_leaves = sorted(
                filter(candidates.get, candidates),
                key=lambda leaf: -candidates[leaf][0],
            )
            max_splits = self._max_leaves - len(histograms)
            splits = {
                leaf: candidates[leaf][1] for leaf in sorted(ranked_leaves[:max_splits])
            }
            tree = tree.with_leaves(
                splits.get(*leaf) for leaf in enumerate(tree.leaves())
            )
            if not splits or not remaining_levels:
                break
            histograms = _split_histograms(
                histograms, splits, lambda leaves: histogram_fn(tree, leaves)
            )
        return tree

    def _best_split(self, histogram: np.ndarray) -> tuple[float, Node] | None:
        """Return ``(gain, split)`` for the highest-gain split, or ``None`` if none qualifies."""
        order = np.arange(histogram.shape[1])
        for feature in self._categories:
            # The optimal category subset is contiguous once sorted by gradient-to-Hessian ratio.
            bins = slice(*self._starts[feature : feature + 2])
            gradient, hessian, _ = histogram[:, bins]
            order[bins] = order[bins][
                np.argsort(gradient / np.maximum(hessian, 1), kind="stable")
            ]

        totals = self._totals(histogram)
        left = histogram[:, order].cumsum(axis=1) - np.outer(
            totals, self._feature_of_bin
        )
        right = totals[:, None] - left
        gains = _loss_reduction(left) + _loss_reduction(right) - _loss_reduction(totals)
        gains[np.minimum(left[2], right[2]) < self._min_leaf_rows] = 0
        best_index = int(gains.argmax())
        if gains[best_index] < 1:
            return None

        feature = int(self._feature_of_bin[best_index])
        start, end = self._starts[feature : feature + 2]
        left_leaf = self._leaf(left[:, best_index])
        right_leaf = self._leaf(right[:, best_index])
        split = self._leaf(totals)._replace(
            feature=feature, left=left_leaf, right=right_leaf
        )
        if feature not in self._categories:
            return gains[best_index], split._replace(threshold=int(best_index - start))
        # Store the smaller child's codes, so categories unseen at this node go to the larger child.
        left_bins = order[start : best_index + 1]
        if left_leaf.rows > right_leaf.rows:
            left_bins = order[best_index + 1 : end]
            split = split._replace(left=right_leaf, right=left_leaf)
        codes = np.sort(left_bins[histogram[2, left_bins] > 0]) - start
        return gains[best_index], split._replace(left_codes=codes.tolist())

    def _totals(self, histogram: np.ndarray) -> np.ndarray:
        return histogram[:, : self._starts[1]].sum(axis=1)

    def _leaf(self, sums: np.ndarray) -> Node:
        return Node(self._learning_rate * float(_newton_step(sums)), int(sums[2]))


def _split_histograms(
    histograms: list[np.ndarray],
    splits: dict[int, Node],
    histogram_fn: Callable[[Sequence[int]], np.ndarray],
) -> list[np.ndarray]:
    """Return the leaf histograms after applying ``splits``, using histogram subtraction.

    Only the smaller child of each split is computed from the data.
    """
    smaller_sides = {
        leaf: int(split.right.rows < split.left.rows) for leaf, split in splits.items()
    }
    child_indices = [
        leaf + offset + smaller_sides[leaf] for offset, leaf in enumerate(splits)
    ]
    smaller_hists = dict(zip(splits, histogram_fn(child_indices)))
    result = []
    for leaf, parent in enumerate(histograms):
        children = (
            [smaller_hists[leaf], parent - smaller_hists[leaf]]
            if leaf in splits
            else [parent]
        )
        result += reversed(children) if smaller_sides.get(leaf) else children
    return result


def _newton_step(sums: np.ndarray) -> np.ndarray:
    return np.clip(-sums[0] / np.maximum(sums[1], 1), -MAX_DELTA_STEP, MAX_DELTA_STEP)


def _loss_reduction(sums: np.ndarray) -> np.ndarray:
    """Return the second-order estimate of the loss reduction from the clipped Newton step."""
    step = _newton_step(sums)
    return -step * (sums[0] + step * sums[1] / 2)
