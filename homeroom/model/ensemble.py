"""Scoring, feature attribution and persistence for a fitted attrition model."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from homeroom.functions.risk import log_odds_to_probability
from homeroom.model import encoding, shapley, trees
from homeroom.model.encoding import FEATURES, CategoryCodes, inputs
from homeroom.model.shapley import shapley_indices
from homeroom.model.trees import Node, total_output
from homeroom.sources.storage import replace_text

FEATURE_PAIRS = tuple(combinations(FEATURES, 2))

# Pickle these modules by value so they ship with the tasks. Executors need NumPy and PyArrow but
# do not need this package installed.
for module in (encoding, shapley, trees):
    cloudpickle.register_pickle_by_value(module)


@dataclass(frozen=True)
class AttritionModel:
    """A tree ensemble whose outputs sum to the log-odds of attrition, with its category codes.

    Its column expressions work on any DataFrame that has the ``FEATURES``. They need no shuffle,
    and only the eleven features of each row are sent to Python, in Arrow batches.
    """

    codes: CategoryCodes
    trees: list[Node]
    training_rows: int
    training_leavers: int

    @property
    def base_value(self) -> float:
        """The mean log-odds of the training rows: the score when no feature is known."""
        return sum(tree.mean() for tree in self.trees)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``log_odds`` and ``attrition_probability`` columns."""
        scored_df = df.withColumn("log_odds", self.log_odds())
        return scored_df.withColumn(
            "attrition_probability", log_odds_to_probability(col("log_odds"))
        )

    def log_odds(self) -> Column:
        """Return the predicted log-odds of attrition."""
        return self._per_batch(total_output)[0]

    def attributions(self) -> Column:
        """Return an array of per-feature Shapley values.

        Together with ``base_value``, they sum to the log-odds.
        """
        return self._per_batch(partial(shapley_indices, group_size=1, tables={}))

    def interactions(self) -> Column:
        """Return an array of Shapley interaction indices, one for each of ``FEATURE_PAIRS``."""
        return self._per_batch(partial(shapley_indices, group_size=2, tables={}))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON document, overwriting any existing model at ``path``."""
        document = {
            "features": FEATURES,
            "categories": self.codes.values,
            "training_rows": self.training_rows,
            "training_leavers": self.training_leavers,
            "trees": [tree.to_dict() for tree in self.trees],
        }
        replace_text(spark, json.dumps(document), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AttritionModel:
        """Load the model that ``save`` wrote to ``path``."""
        document = json.loads(spark.read.text(path).first().value)
        if tuple(document["features"]) != FEATURES:
            raise ValueError(f"The model at {path} was fitted on other features")
        return cls(
            CategoryCodes(document["categories"]),
            [Node.from_dict(tree) for tree in document["trees"]],
            document["training_rows"],
            document["training_leavers"],
        )

    def _per_batch(
        self, batch_fn: Callable[[list[Node], np.ndarray], np.ndarray]
    ) -> Column:
        """Apply ``batch_fn`` in an Arrow UDF and return the result as an array column.

        ``batch_fn`` must return a matrix with one column per student in the batch.
        """
        fitted_trees, codes = self.trees, self.codes

        @arrow_udf("array<double>")
        def apply_trees(batch: pa.Array) -> pa.Array:
            result = batch_fn(fitted_trees, codes.matrix(batch))
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(result)
            return pa.ListArray.from_arrays(offsets, result.T.ravel())

        return apply_trees(inputs())
