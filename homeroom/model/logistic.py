"""L2-penalized logistic regression of attrition on the numeric features."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from homeroom.model.encoding import count_outcomes
from homeroom.model.scaling import (
    NUMERIC_FEATURES,
    FeatureScale,
    fit_scales,
    standardize_features,
)
from homeroom.operators.layout import repartition_deterministically
from homeroom.sources.schemas import STUDENT_ID

# Multiplies the sum of squared weights, which is then added to the mean loss.
REG_PARAM = 0.005


class LogisticModel(NamedTuple):
    """A fitted logistic regression with an intercept and one weight per standardized feature."""

    scales: list[FeatureScale]
    intercept: float
    weights: list[float]

    def log_odds(self) -> Column:
        """Return the predicted log-odds of attrition."""
        inputs = standardize_features(self.scales)
        return self.intercept + sum(
            weight * inputs[i] for i, weight in enumerate(self.weights)
        )


def fit_logistic(training: DataFrame, penalty: float = REG_PARAM) -> LogisticModel:
    """Fit a model that minimizes the penalized log loss on the materialized ``training`` rows."""
    num_students, _ = count_outcomes(training)
    scales = fit_scales(training, NUMERIC_FEATURES)
    vectors_df = repartition_deterministically(
        training, num_students, STUDENT_ID
    ).select(
        array_to_vector(standardize_features(scales)).alias("features"),
        col("attrited").cast("double").alias("label"),
    )
    # MLlib multiplies regParam by half the sum of squares.
    estimator = LogisticRegression(
        regParam=2 * penalty, standardization=False, tol=1e-14, maxIter=500
    )
    model = estimator.fit(vectors_df)
    return LogisticModel(scales, model.intercept, model.coefficients.toArray().tolist())
