"""Survival analysis of attrition: durations and an L2-penalized Cox proportional hazards model."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    datediff,
    exp,
    lit,
    when,
    zip_with,
)

# Multiplies the sum of squared weights, which is then subtracted from the mean log-likelihood.
L2_PENALTY = 0.005

MAX_ITERATIONS = 100

# Newton's method converges quadratically, so a final step this small leaves an error near 1e-12.
STEP_TOLERANCE = 1e-6


class Objective(NamedTuple):
    """The penalized mean partial log-likelihood at given weights, with its gradient and Hessian."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def with_duration(df: DataFrame, since: str) -> DataFrame:
    """Add ``duration``, the days from ``since`` to attrition, or to the end of term if censored.

    Only rows with a duration of at least one day are kept.
    """
    end_date = when(col("attrited"), col("last_sa_day")).otherwise(col("end_date"))
    return df.withColumn("duration", datediff(end_date, since)).filter(
        col("duration") >= 1
    )


def fit_cox(df: DataFrame, width: int, penalty: float = L2_PENALTY) -> np.ndarray:
    """Fit Cox weights on a materialized DataFrame of ``duration``, ``attrited`` and ``inputs``.

    Uses Newton's method with step halving. Each iteration runs one aggregation that returns a row
    per distinct duration, so the collected result is bounded by the number of days in a term.
    """
    weights = np.zeros(width)
    best, step = None, np.zeros(width)
    for _ in range(MAX_ITERATIONS):
        candidate = _evaluate_objective(df, weights + step, penalty)
        if best is None or candidate.value >= best.value:
            weights, best = weights + step, candidate
            step = np.linalg.solve(-best.hessian, best.gradient)
        else:
            step /= 2
        if np.abs(step).max() < STEP_TOLERANCE:
            return weights + step
    raise RuntimeError(f"The hazard model did not converge in {MAX_ITERATIONS} passes")


def _evaluate_objective(
    df: DataFrame, weights: np.ndarray, penalty: float
) -> Objective:
    """Evaluate the objective using Breslow's method: tied events share that day's full risk set."""
    num_features = len(weights)
    inputs = [col("inputs")[i] for i in range(num_features)]
    upper_indices = np.triu_indices(num_features)
    hazard = col("hazard")
    event = col("attrited").cast("double")
    # A single array literal keeps the weights out of the generated code, so it compiles only once.
    terms = zip_with(
        "inputs", lit(weights.tolist()), lambda value, weight: value * weight
    )
    sums_df = (
        df.withColumn("hazard", aggregate(terms, lit(0.0), lambda acc, x: acc + x, exp))
        .groupBy("duration")
        .agg(
            count("*"),
            F.sum(event),
            array(*(F.sum(event * value) for value in inputs)),
            F.sum(hazard),
            array(*(F.sum(hazard * value) for value in inputs)),
            array(
                *(F.sum(hazard * inputs[i] * inputs[j]) for i, j in zip(*upper_indices))
            ),
        )
    )
    rows_desc = sorted(sums_df.collect(), reverse=True)
    _, row_counts, events, event_inputs, *daily_moments = map(np.array, zip(*rows_desc))
    risk_sums, first_moment, second_moment = (
        np.cumsum(moment, axis=0) for moment in daily_moments
    )

    means = first_moment / risk_sums[:, None]
    products = np.zeros((num_features, num_features))
    products[upper_indices] = products.T[upper_indices] = (
        events / risk_sums
    ) @ second_moment
    observed = event_inputs.sum(axis=0)
    num_rows = row_counts.sum()
    return Objective(
        (observed @ weights - events @ np.log(risk_sums)) / num_rows
        - penalty * weights @ weights,
        (observed - events @ means) / num_rows - 2 * penalty * weights,
        ((means.T * events) @ means - products) / num_rows
        - 2 * penalty * np.eye(num_features),
    )
