"""Evaluation metrics for attrition predictions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, when

from homeroom.functions.risk import DECISION_THRESHOLD, predicts_leaving
from homeroom.model.encoding import inputs
from homeroom.model.ensemble import AttritionModel
from homeroom.model.trees import staged_outputs
from homeroom.operators.running import with_running_totals

ROUND_TOTALS_SCHEMA = (
    "round_no int, students bigint, leavers bigint, errors bigint, loss double"
)


def errors_by_round(model: AttritionModel, df: DataFrame) -> DataFrame:
    """Return the classification errors and mean log loss after each boosting round.

    Each batch is pre-aggregated to one row per ``round_no`` in the task that scores it.
    """
    trees, codes = model.trees, model.codes

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_odds = staged_outputs(trees, codes.matrix(batch["inputs"]))
            labels = batch["attrited"].to_numpy(zero_copy_only=False)
            predictions = 1 / (1 + np.exp(-log_odds)) > DECISION_THRESHOLD
            yield pa.record_batch(
                {
                    "round_no": np.arange(1, len(trees) + 1, dtype=np.int32),
                    "students": np.full(len(trees), len(labels)),
                    "leavers": np.full(len(trees), labels.sum()),
                    "errors": (predictions != labels).sum(axis=1),
                    "loss": np.logaddexp(0, np.where(labels, -log_odds, log_odds)).sum(
                        axis=1
                    ),
                }
            )

    return (
        df.select(inputs().alias("inputs"), "attrited")
        .mapInArrow(aggregate_batches, ROUND_TOTALS_SCHEMA)
        .groupBy("round_no")
        .agg(
            *(F.sum(name).alias(name) for name in ("students", "leavers", "errors")),
            (F.sum("errors") / F.sum("students")).alias("binary_error"),
            (F.sum("loss") / F.sum("students")).alias("log_loss"),
        )
    )


def count_outcomes_by_score(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the students who ``left`` and ``stayed``, grouped by ``keys`` and probability."""
    attrited = col("attrited")
    return scored_df.groupBy(*keys, "attrition_probability").agg(
        count_if(attrited).alias("left"), count_if(~attrited).alias("stayed")
    )


def compute_classification_metrics(
    scored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute confusion counts, error rate, exact ROC AUC and Brier score, grouped by ``keys``.

    ROC AUC is derived from the number of stayers below each distinct probability, which avoids
    enumerating pairs or sorting a whole group in one task.
    """
    probability, leavers, stayers = map(
        col, ("attrition_probability", "left", "stayed")
    )
    counts_df = count_outcomes_by_score(scored_df, keys)
    ranked_df = with_running_totals(
        counts_df, [*keys, probability], stayers_so_far=stayers
    )

    # The running total spans all groups, so subtract its value at the start of each group.
    stayers_below = (col("stayers_so_far") - stayers).cast("decimal(19,0)")
    twice_u_statistic = F.sum(leavers * (2 * stayers_below + stayers)) - 2 * F.sum(
        leavers
    ) * F.min(stayers_below)
    num_pairs = F.sum(leavers).cast("double") * F.sum(stayers)
    num_students = F.sum(leavers + stayers)
    prediction = predicts_leaving(probability)
    return ranked_df.groupBy(*keys).agg(
        num_students.alias("students"),
        F.sum(leavers).alias("leavers"),
        _sum_if(prediction, leavers).alias("true_positives"),
        _sum_if(prediction, stayers).alias("false_positives"),
        (F.sum(when(prediction, stayers).otherwise(leavers)) / num_students).alias(
            "binary_error"
        ),
        try_divide(twice_u_statistic.cast("double"), 2 * num_pairs).alias("roc_auc"),
        (
            F.sum(leavers * (1 - probability) ** 2 + stayers * probability**2)
            / num_students
        ).alias("brier"),
    )


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))
