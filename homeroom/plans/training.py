"""Jobs for feature encoding and for model training, tuning, saving and loading."""

from __future__ import annotations

from datetime import date
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, lit, when

from homeroom.features.table import model_rows
from homeroom.functions.risk import predicts_leaving, log_odds_to_probability
from homeroom.model.boosting import BoostingConfig, fit_model
from homeroom.model.encoding import FEATURES, encode
from homeroom.model.ensemble import AttritionModel
from homeroom.model.forecast import NUM_FOLDS, fit_without_fold, forecast, training_rows
from homeroom.model.logistic import fit_logistic
from homeroom.model.metrics import errors_by_round
from homeroom.periods import (
    STANDARD_RUN_DATE,
    training_and_scoring_periods,
    scoring_period,
)
from homeroom.session import map_concurrently
from homeroom.sources.schemas import STUDENT_ID
from homeroom.sources.storage import materialize, new_folder, replace_table
from homeroom.sources.warehouse import Warehouse


def encode_features(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Encode the training and scoring features, using category codes from the training set only."""
    features_df = materialize(
        model_rows(Warehouse(spark, data_dir), training_and_scoring_periods(run_date))
    )
    is_training = col("run_date") != run_date
    return encode(features_df, features_df.filter(is_training)).select(
        when(is_training, "training").otherwise("scoring").alias("dataset"),
        STUDENT_ID,
        *FEATURES,
        when(is_training, col("attrited").cast("int")).alias("label"),
    )


def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    rounds: int = BoostingConfig.rounds,
    learning_rate: float = BoostingConfig.learning_rate,
    max_leaves: int = BoostingConfig.max_leaves,
    output: str | None = None,
) -> DataFrame:
    """Train the attrition classifier on last year's cohort, save it, and return per-tree stats."""
    training_df = training_rows(Warehouse(spark, data_dir), run_date)
    model = fit_model(training_df, BoostingConfig(rounds, learning_rate, max_leaves))
    model.save(spark, output or new_folder(spark, "model"))
    leaf_sizes = [[leaf.rows for leaf in tree.leaves()] for tree in model.trees]
    leaf_counts = lit([len(sizes) for sizes in leaf_sizes])
    min_leaf_sizes = lit([min(sizes) for sizes in leaf_sizes]).cast("array<bigint>")
    tree_no = col("round_no")
    return errors_by_round(model, training_df).select(
        tree_no.alias("tree_no"),
        col("students").alias("training_rows"),
        col("leavers").alias("training_leavers"),
        element_at(leaf_counts, tree_no).alias("leaf_count"),
        element_at(min_leaf_sizes, tree_no).alias("smallest_leaf_rows"),
        col("log_loss").alias("training_log_loss"),
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Load a saved model and return a probability and binary prediction for each current student.

    Without ``model_path``, a model for the run date is fitted and saved first.
    """
    warehouse = Warehouse(spark, data_dir)
    if model_path is None:
        model_path = new_folder(spark, "model")
        fit_model(training_rows(warehouse, run_date)).save(spark, model_path)
    model = AttritionModel.load(spark, model_path)
    probability = col("attrition_probability")
    return model.score(model_rows(warehouse, [scoring_period(run_date)])).select(
        STUDENT_ID,
        "log_odds",
        probability,
        predicts_leaving(probability).alias("predicted_attrition"),
        "attrited",
    )


def error_by_round(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Compute the error after each boosting round, for the training year and the following year.

    Once the two curves diverge, additional trees only overfit the training year.
    """
    run = forecast(Warehouse(spark, data_dir), run_date, model_path)
    training_errors, scoring_errors = (
        errors_by_round(run.model, df).select(lit(dataset).alias("dataset"), "*")
        for dataset, df in (("training", run.training), ("scoring", run.students))
    )
    return training_errors.union(scoring_errors)


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    max_leaves: tuple[int, ...] = (8, 31),
    rounds: tuple[int, ...] = (25, 50, 100),
    folds: int = NUM_FOLDS,
    output: str | None = None,
) -> DataFrame:
    """Grid-search tree size and number of rounds by cross-validated error; save the best model.

    Folds are assigned by student ID modulo ``folds``. A model with fewer rounds is a prefix of one
    with more, so each combination of fold and tree size needs one fit. The fits run concurrently.
    """
    training_df = training_rows(Warehouse(spark, data_dir), run_date)

    def evaluate_fold(trial: tuple[int, int]) -> DataFrame:
        leaf_limit, fold = trial
        model, holdout_df = fit_without_fold(
            training_df, fold, folds, BoostingConfig(max(rounds), max_leaves=leaf_limit)
        )
        return errors_by_round(model, holdout_df).withColumn(
            "max_leaves", lit(leaf_limit)
        )

    fold_metrics = map_concurrently(
        spark, evaluate_fold, product(max_leaves, range(folds))
    )
    student_count = F.sum("students")
    candidates = materialize(
        reduce(DataFrame.union, fold_metrics)
        .filter(col("round_no").isin(*rounds))
        .groupBy("max_leaves", col("round_no").alias("rounds"))
        .agg(
            *(F.sum(name).alias(name) for name in ("students", "leavers", "errors")),
            (F.sum("errors") / student_count).alias("binary_error"),
            (F.sum(col("log_loss") * col("students")) / student_count).alias(
                "log_loss"
            ),
        )
    )
    best = candidates.orderBy("errors", "log_loss", "max_leaves", "rounds").first()
    model = fit_model(
        training_df, BoostingConfig(best.rounds, max_leaves=best.max_leaves)
    )
    model.save(spark, output or new_folder(spark, "model"))
    is_best = (col("max_leaves") == best.max_leaves) & (col("rounds") == best.rounds)
    return candidates.withColumn("chosen", is_best)


def logistic_baseline(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Score current students with logistic regression, an interpretable baseline for the trees.

    The intercept, weights and feature scaling parameters are written to ``output``.
    """
    features_df = materialize(
        model_rows(Warehouse(spark, data_dir), training_and_scoring_periods(run_date))
    )
    is_current = col("run_date") == run_date
    model = fit_logistic(features_df.filter(~is_current))
    terms = [
        scale._asdict() | {"weight": w} for scale, w in zip(model.scales, model.weights)
    ]
    terms.append({"feature": "intercept", "weight": model.intercept})
    weights_df = spark.createDataFrame(pa.Table.from_pylist(terms))
    replace_table(weights_df, output or new_folder(spark, "logistic-weights"))
    probability = log_odds_to_probability(model.log_odds()).alias(
        "attrition_probability"
    )
    return features_df.filter(is_current).select(STUDENT_ID, probability, "attrited")
