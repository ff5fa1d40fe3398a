"""Bin the model's features into a few levels each for reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit

from homeroom.model.encoding import COUNT_FEATURES, FEATURES, RATE_FEATURES

# A rate's level is the number of bin edges that it meets or exceeds.
RATE_BIN_EDGES = (0.02, 0.05, 0.1, 0.2)

# Counts at or above this cap share a level.
COUNT_CAP = 5


def unpivot_feature_levels(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one row per student and ``feature``.

    ``feature_value`` holds the feature's level as a nullable string.
    """
    levels_df = df.select(
        *id_cols,
        *(_feature_level(name).cast("string").alias(name) for name in FEATURES),
    )
    return levels_df.unpivot(list(id_cols), list(FEATURES), "feature", "feature_value")


def _feature_level(name: str) -> Column:
    if name in RATE_FEATURES:
        return sum((col(name) >= edge).cast("int") for edge in RATE_BIN_EDGES)
    if name in COUNT_FEATURES:
        return least(name, lit(COUNT_CAP))
    return col(name)
