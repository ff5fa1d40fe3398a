"""Regression tree structure and batch prediction.

A batch is an array of shape ``(n_features, n_students)``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """A node of a fitted regression tree. The root node represents the whole tree.

    ``rows`` is the number of training rows that reach the node, and ``value`` is their log-odds.
    An internal node routes a student left if their ``feature`` is at most ``threshold`` or, for a
    categorical feature, is in ``left_codes``.
    """

    value: float
    rows: int
    feature: int | None = None
    threshold: float | None = None
    left_codes: list[int] | None = None
    left: Node | None = None
    right: Node | None = None

    @property
    def is_leaf(self) -> bool:
        """Whether the node has no split."""
        return self.feature is None

    def leaves(self) -> Iterator[Node]:
        """Yield the leaves from left to right."""
        if self.is_leaf:
            yield self
        else:
            yield from self.left.leaves()
            yield from self.right.leaves()

    def splits(self) -> Iterator[Node]:
        """Yield the internal nodes in pre-order."""
        if not self.is_leaf:
            yield self
            yield from self.left.splits()
            yield from self.right.splits()

    def mean(self) -> float:
        """Return the tree's mean prediction over its training rows."""
        return sum(leaf.value * leaf.rows for leaf in self.leaves()) / self.rows

    def goes_left(self, values: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the feature values that this split routes to the left child."""
        if self.left_codes is None:
            return values <= self.threshold
        is_left = np.zeros(max(self.left_codes) + 2, dtype=bool)
        is_left[self.left_codes] = True
        return is_left.take(values.astype(np.intp), mode="clip")

    def route(
        self, batch: np.ndarray, students: np.ndarray | None = None
    ) -> Iterator[tuple[Node, np.ndarray]]:
        """Yield each leaf, from left to right, with the indices of the students that reach it.

        Only the splits on a student's decision path are evaluated for that student.
        """
        if students is None:
            students = np.arange(batch.shape[1])
        if self.is_leaf:
            yield self, students
        else:
            left_mask = self.goes_left(batch[self.feature].take(students))
            yield from self.left.route(batch, students.compress(left_mask))
            yield from self.right.route(batch, students.compress(~left_mask))

    def predict(self, batch: np.ndarray) -> np.ndarray:
        """Return the leaf value for each student in the batch."""
        predictions = np.empty(batch.shape[1])
        for leaf, students in self.route(batch):
            predictions[students] = leaf.value
        return predictions

    def with_leaves(self, subtrees: Iterator[Node]) -> Node:
        """Return a copy of the tree with its leaves replaced, left to right, by ``subtrees``."""
        if self.is_leaf:
            return next(subtrees)
        left = self.left.with_leaves(subtrees)
        return self._replace(left=left, right=self.right.with_leaves(subtrees))

    def shifted(self, offset: float) -> Node:
        """Return a copy of the tree with ``offset`` added to every node's value."""
        node = self._replace(value=self.value + offset)
        if self.is_leaf:
            return node
        return node._replace(
            left=self.left.shifted(offset), right=self.right.shifted(offset)
        )

    def to_dict(self) -> dict:
        """Serialize the tree to a nested dict."""
        fields = {
            name: value for name, value in self._asdict().items() if value is not None
        }
        if self.is_leaf:
            return fields
        return fields | {"left": self.left.to_dict(), "right": self.right.to_dict()}

    @classmethod
    def from_dict(cls, fields: dict) -> Node:
        """Deserialize a tree from the output of ``to_dict``."""
        sides = [side for side in ("left", "right") if side in fields]
        children = {side: cls.from_dict(fields[side]) for side in sides}
        return cls(**fields | children)


def total_output(trees: Sequence[Node], batch: np.ndarray) -> np.ndarray:
    """Return the sum of all trees' predictions, with shape ``(1, n_students)``."""
    return np.atleast_2d(sum(tree.predict(batch) for tree in trees))


def staged_outputs(trees: Sequence[Node], batch: np.ndarray) -> np.ndarray:
    """Return the cumulative predictions after each tree, with shape ``(n_trees, n_students)``."""
    return np.cumsum([tree.predict(batch) for tree in trees], axis=0)
