"""Jobs for model promotion and probability calibration."""

from __future__ import annotations

from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from homeroom.features.table import model_rows
from homeroom.functions.risk import risk_band
from homeroom.model.boosting import fit_model
from homeroom.model.ensemble import AttritionModel
from homeroom.model.forecast import NUM_FOLDS, fit_without_fold, in_fold
from homeroom.model.isotonic import fit_calibrator
from homeroom.model.metrics import compute_classification_metrics
from homeroom.periods import (
    STANDARD_RUN_DATE,
    training_and_scoring_periods,
    training_period,
)
from homeroom.session import map_concurrently
from homeroom.sources.schemas import STUDENT_ID, to_ddl
from homeroom.sources.storage import materialize, new_folder
from homeroom.sources.versioned import VersionedTable
from homeroom.sources.warehouse import Warehouse

# One of this many folds is held out to validate a candidate model.
HOLDOUT_FOLDS = 5

DECISIONS_SCHEMA = {
    "run_date": "date",
    "training_rows": "bigint",
    "holdout_rows": "bigint",
    "holdout_leavers": "bigint",
    "holdout_roc_auc": "double",
    "decision": "string",
    "serving_model_date": "date",
    "students": "bigint",
    "expected_leavers": "double",
}
SERVED_SCORES_SCHEMA = {
    "run_date": "date",
    STUDENT_ID: "bigint",
    "attrition_probability": "double",
    "model_date": "date",
}


class HoldoutEvaluation(NamedTuple):
    """Holdout validation result for one run date's candidate model."""

    training_rows: int
    holdout_rows: int
    holdout_leavers: int
    holdout_roc_auc: float | None = None
    decision: str = "unusable"
    model: AttritionModel | None = None


def promote_serving_model(
    spark: SparkSession,
    data_dir: str,
    run_dates: tuple[date, ...] = (
        date(2024, 1, 19),
        date(2024, 1, 22),
        date(2024, 1, 23),
    ),
    roc_floor: float = 0.6,
    output: str | None = None,
) -> DataFrame:
    """Retrain on each run date, and score with the latest model that passed holdout validation.

    Students whose ID is divisible by 5 form the holdout set. A candidate is ``promoted`` if its
    holdout ROC AUC exceeds ``roc_floor``, and ``rejected`` otherwise. A date is ``unusable`` if
    either split is missing a class. No students are scored until a model has been promoted.

    Promoted models are saved to ``<output>/models/<run date>``, decisions to ``<output>/decisions``
    and scores to ``<output>/scores``. Dates that already have a decision are never reprocessed.
    """
    output = output or new_folder(spark, "serving")
    decisions = VersionedTable(spark, f"{output}/decisions", to_ddl(DECISIONS_SCHEMA))
    pending_dates = sorted(
        day for day in set(run_dates) if str(day) not in decisions.labels()
    )
    if pending_dates:
        periods = sorted(
            {
                period
                for day in pending_dates
                for period in training_and_scoring_periods(day)
            }
        )
        features_df = materialize(model_rows(Warehouse(spark, data_dir), periods))
        cohorts = (
            features_df.filter(col("run_date") == training_period(day).as_of)
            for day in pending_dates
        )
        evaluations = map_concurrently(
            spark,
            lambda training_df: evaluate_candidate(training_df, roc_floor),
            cohorts,
        )
        for day, evaluation in zip(pending_dates, evaluations):
            _persist_serving_run(
                day,
                evaluation,
                features_df.filter(col("run_date") == day),
                decisions,
                output,
            )
    return decisions.read().filter(col("run_date").isin(*run_dates))


def evaluate_candidate(training_df: DataFrame, roc_floor: float) -> HoldoutEvaluation:
    """Fit and evaluate a candidate on a train/holdout split of the materialized ``training_df``."""
    is_holdout = in_fold(0, HOLDOUT_FOLDS)
    attrited = col("attrited")
    conditions = (
        is_holdout & attrited,
        is_holdout & ~attrited,
        ~is_holdout & attrited,
        ~is_holdout & ~attrited,
    )
    class_counts = training_df.agg(*map(count_if, conditions)).first()
    row_counts = sum(class_counts), class_counts[0] + class_counts[1], class_counts[0]
    if not all(class_counts):
        return HoldoutEvaluation(*row_counts)
    model, holdout_df = fit_without_fold(training_df, 0, HOLDOUT_FOLDS)
    auc = compute_classification_metrics(model.score(holdout_df), []).first().roc_auc
    return HoldoutEvaluation(
        *row_counts, auc, "promoted" if auc > roc_floor else "rejected", model
    )


def recalibrate_risk_scores(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    folds: int = NUM_FOLDS,
    output: str | None = None,
) -> DataFrame:
    """Calibrate current students' probabilities so risk bands better match actual attrition rates.

    The calibrator is an isotonic regression fitted on out-of-fold predictions for last year's
    cohort. It is saved to ``<output>/correction``. The model it calibrates is trained on the full
    training set and saved to ``<output>/model``.
    """
    output = output or new_folder(spark, "calibrated-model")
    features_df = materialize(
        model_rows(Warehouse(spark, data_dir), training_and_scoring_periods(run_date))
    )
    is_current = col("run_date") == run_date
    probability = col("attrition_probability")
    training_df = features_df.filter(~is_current)

    def fit_excluding_fold(fold: int | None) -> AttritionModel:
        return fit_model(
            training_df if fold is None else training_df.filter(~in_fold(fold, folds))
        )

    model, *fold_models = map_concurrently(
        spark, fit_excluding_fold, [None, *range(folds)]
    )
    fold_scores = (
        fold_model.score(training_df.filter(in_fold(fold, folds)))
        for fold, fold_model in enumerate(fold_models)
    )
    out_of_fold_df = materialize(
        reduce(DataFrame.union, fold_scores).select(probability, "attrited")
    )
    calibrator = fit_calibrator(out_of_fold_df)
    model.save(spark, f"{output}/model")
    calibrator.save(spark, f"{output}/correction")
    calibrated_probability = col("calibrated_probability")
    return (
        model.score(features_df.filter(is_current))
        .withColumn("calibrated_probability", calibrator.apply(probability))
        .withColumn("calibrated_risk", risk_band(calibrated_probability))
        .select(
            STUDENT_ID,
            probability,
            calibrated_probability,
            "calibrated_risk",
            "attrited",
        )
    )


def _persist_serving_run(
    run_date: date,
    evaluation: HoldoutEvaluation,
    students: DataFrame,
    decisions: VersionedTable,
    output: str,
) -> None:
    """Save the model if promoted, write the run's scores, and only then record the decision."""
    spark = students.sparkSession
    expected_leavers = None
    if evaluation.decision == "promoted":
        evaluation.model.save(spark, f"{output}/models/{run_date}")
        model_date = run_date
    else:
        promoted_df = decisions.read().filter(col("decision") == "promoted")
        (model_date,) = (
            promoted_df.filter(col("run_date") < run_date)
            .agg(F.max("run_date"))
            .first()
        )

    if model_date:
        scored_df = AttritionModel.load(spark, f"{output}/models/{model_date}").score(
            students
        )
        scores = materialize(
            scored_df.withColumn("model_date", lit(model_date)).select(
                *SERVED_SCORES_SCHEMA
            )
        )
        VersionedTable(spark, f"{output}/scores", to_ddl(SERVED_SCORES_SCHEMA)).append(
            str(run_date), scores
        )
        # Sum as decimals so the result does not depend on row order.
        (total,) = scores.agg(
            F.sum(col("attrition_probability").cast("decimal(21,20)"))
        ).first()
        expected_leavers = float(total or 0)

    values = evaluation._asdict() | {
        "run_date": run_date,
        "serving_model_date": model_date,
        "students": students.count(),
        "expected_leavers": expected_leavers,
    }
    columns = (
        lit(values[name]).cast(dtype).alias(name)
        for name, dtype in DECISIONS_SCHEMA.items()
    )
    decisions.append(str(run_date), spark.range(1, numPartitions=1).select(*columns))
