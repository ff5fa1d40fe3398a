"""Probability calibration by isotonic regression, the best non-decreasing fit to the outcomes."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from homeroom.model.metrics import count_outcomes_by_score
from homeroom.sources.storage import replace_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A probability range that maps to one calibrated value: (lowest, highest, leavers, stayers).
Pool = tuple[float, float, int, int]
POOL_SCHEMA = "lowest double, highest double, leavers bigint, stayers bigint"


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A piecewise linear mapping from ascending ``probabilities`` to their ``corrected`` values."""

    probabilities: list[float]
    corrected: list[float]

    def apply(self, probability: Column) -> Column:
        """Return the calibrated probability, using the endpoint values outside the fitted range."""
        boundaries = np.array(self.probabilities)
        calibrated = np.array(self.corrected)

        @arrow_udf("double")
        def interpolate(scores: pa.Array) -> pa.Array:
            # Cap at the next boundary's value so that rounding cannot break monotonicity.
            upper_bounds = calibrated.take(
                np.searchsorted(boundaries, scores), mode="clip"
            )
            return pa.array(
                np.minimum(np.interp(scores, boundaries, calibrated), upper_bounds)
            )

        return interpolate(probability)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the calibrator as one JSON document, overwriting any existing one at ``path``."""
        replace_text(spark, json.dumps(asdict(self)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IsotonicCalibrator:
        """Load the calibrator that ``save`` wrote to ``path``."""
        return cls(**json.loads(spark.read.text(path).first().value))


def fit_calibrator(scored_df: DataFrame) -> IsotonicCalibrator:
    """Fit a least-squares isotonic regression of ``attrited`` on ``attrition_probability``.

    Pooling adjacent violators gives the same result in any order, so each task pools its own range
    partition. Only the few remaining pools are collected and merged on the driver.
    """

    def pool_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        if pools := pool_adjacent_violators(
            (score, score, *counts) for score, *counts in rows
        ):
            yield pa.record_batch(
                list(zip(*pools)), ["lowest", "highest", "leavers", "stayers"]
            )

    score_col = "attrition_probability"
    partitioned_df = (
        count_outcomes_by_score(scored_df, [])
        .repartitionByRange(score_col)
        .sortWithinPartitions(score_col)
    )
    pools = pool_adjacent_violators(
        sorted(partitioned_df.mapInArrow(pool_partition, POOL_SCHEMA).collect())
    )
    points = {
        bound: leavers / (leavers + stayers)
        for *bounds, leavers, stayers in pools
        for bound in bounds
    }
    return IsotonicCalibrator(list(points), list(points.values()))


def pool_adjacent_violators(sorted_pools: Iterable[Pool]) -> list[Pool]:
    """Merge adjacent pools until their attrition rates are strictly increasing."""
    pools = []
    for lowest, highest, leavers, stayers in sorted_pools:
        while pools and pools[-1][2] * stayers >= leavers * pools[-1][3]:
            lowest, _, prev_leavers, prev_stayers = pools.pop()
            leavers = leavers + prev_leavers
            stayers = stayers + prev_stayers
        pools.append((lowest, highest, leavers, stayers))
    return pools
