"""Poisson bootstrap confidence intervals for each group's ROC AUC and error rate.

Each resample weights every student by a Poisson(1) draw, so sampling does not require collecting a
group in one place. Students with the same score and outcome share one draw, whose mean is their
count. Resamples are generated inside tasks, which emit only partial aggregates per score range, so
shuffle size does not grow with the number of resamples times the number of students.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from homeroom.functions.risk import predicts_leaving
from homeroom.model.metrics import count_outcomes_by_score

# Resample ID reserved for the original, unweighted sample.
OBSERVED_SAMPLE_ID = 0


def bootstrap_intervals(
    scored_df: DataFrame,
    group_col: str,
    num_resamples: int,
    confidence: float,
    seed: int,
) -> DataFrame:
    """Return ROC AUC and error rate with percentile intervals, by the string column ``group_col``.

    ROC AUC is only defined for resamples with both classes; ``roc_auc_resamples`` counts those.
    """
    leavers = col("leavers")
    stayers = col("stayers")
    score_window = Window.partitionBy(group_col, "resample").orderBy("lowest_score")
    stayers_below = F.sum(stayers).over(score_window) - stayers
    num_students = F.sum(leavers + stayers)
    num_pairs = F.sum(leavers).cast("double") * F.sum(stayers)
    resample_metrics_df = (
        _resample_score_ranges(scored_df, group_col, num_resamples, seed)
        .withColumn("wins", col("wins") + leavers.cast("double") * stayers_below)
        .groupBy(group_col, "resample")
        .agg(
            num_students.alias("students"),
            F.sum(leavers).alias("leavers"),
            try_divide(F.sum("wins"), num_pairs).alias("roc_auc"),
            try_divide(F.sum("errors"), num_students).alias("binary_error"),
        )
    )
    return resample_metrics_df.groupBy(group_col).agg(
        _observed("students"),
        _observed("leavers"),
        *_with_interval("roc_auc", confidence),
        F.count(_resampled("roc_auc")).alias("roc_auc_resamples"),
        *_with_interval("binary_error", confidence),
    )


def _resample_score_ranges(
    scored_df: DataFrame, group_col: str, num_resamples: int, seed: int
) -> DataFrame:
    """Compute partial aggregates per group, score range and resample.

    ``wins`` counts concordant leaver-stayer pairs within the range, with ties counted as half.
    Each draw is seeded by its group and score, so it does not depend on partition boundaries.
    """
    probability = col("attrition_probability")
    counts_df = count_outcomes_by_score(scored_df, [group_col]).withColumns(
        {
            "flagged": predicts_leaving(probability),
            "seed": shiftrightunsigned(xxhash64(lit(seed), group_col, probability), 1),
        }
    )

    def aggregate_range(
        group_value: str | None, scores_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        counts = scores_pdf[["left", "stayed"]].to_numpy()
        draws = [
            np.vstack(
                [
                    count,
                    np.random.default_rng(row_seed).poisson(count, (num_resamples, 2)),
                ]
            )
            for row_seed, count in zip(scores_pdf.seed, counts)
        ]
        leavers, stayers = np.transpose(draws, (2, 0, 1))
        return pd.DataFrame(
            {
                group_col: group_value,
                "lowest_score": scores_pdf.attrition_probability.min(),
                "resample": np.arange(num_resamples + 1),
                "leavers": leavers.sum(axis=0),
                "stayers": stayers.sum(axis=0),
                "errors": np.where(scores_pdf[["flagged"]], stayers, leavers).sum(
                    axis=0
                ),
                "wins": (leavers * (stayers.cumsum(axis=0) - stayers / 2)).sum(axis=0),
            }
        )

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, scores_pdf in batch.groupby(group_col, dropna=False):
                yield aggregate_range(scores_pdf[group_col].iloc[0], scores_pdf)

    schema = (
        f"`{group_col}` string, lowest_score double, resample int,"
        " leavers bigint, stayers bigint, errors bigint, wins double"
    )
    partitioned_df = counts_df.repartitionByRange(
        group_col, probability
    ).sortWithinPartitions(group_col, probability)
    return partitioned_df.mapInPandas(resample_partition, schema)


def _with_interval(metric: str, confidence: float) -> list[Column]:
    tail = (1 - confidence) / 2
    bounds = percentile(_resampled(metric), [tail, 1 - tail])
    return [
        _observed(metric),
        bounds[0].alias(f"{metric}_low"),
        bounds[1].alias(f"{metric}_high"),
    ]


def _observed(metric: str) -> Column:
    return F.max(when(col("resample") == OBSERVED_SAMPLE_ID, col(metric))).alias(metric)


def _resampled(metric: str) -> Column:
    return when(col("resample") != OBSERVED_SAMPLE_ID, col(metric))
