"""Numeric feature standardization for the linear models and clustering."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, stddev_pop, when

from homeroom.model.encoding import COUNT_FEATURES, FLAG_FEATURES, RATE_FEATURES

# The non-categorical features, used as inputs to the linear models.
NUMERIC_FEATURES = (*FLAG_FEATURES, *RATE_FEATURES, *COUNT_FEATURES, "commute")


class FeatureScale(NamedTuple):
    """A feature's mean and population standard deviation (exactly 0 for a constant feature)."""

    feature: str
    mean: float
    deviation: float


def fit_scales(df: DataFrame, features: Sequence[str]) -> list[FeatureScale]:
    """Compute the mean and standard deviation of each of ``features`` in ``df``."""

    def compute_stats(value: Column) -> Column:
        stddev = when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0)
        return array(coalesce(avg(value), lit(0.0)), stddev)

    stats_row = df.agg(
        *(compute_stats(_feature_as_double(feature)) for feature in features)
    ).first()
    return [
        FeatureScale(feature, *stats) for feature, stats in zip(features, stats_row)
    ]


def standardize_features(scales: Sequence[FeatureScale]) -> Column:
    """Return an array of feature z-scores, using 0 for constant features."""
    z_scores = (
        (_feature_as_double(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in scales
    )
    return array(*z_scores)


def _feature_as_double(feature: str) -> Column:
    """Cast a feature to double and fill nulls with 0; flags become 1 if true and 0 otherwise."""
    return coalesce(col(feature).cast("double"), lit(0.0))
