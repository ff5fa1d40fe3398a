"""Build training and scoring sets from the source tables and fit the attrition model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod

from homeroom.features.table import build_daily_summary, model_rows
from homeroom.model.boosting import BoostingConfig, fit_model
from homeroom.model.ensemble import AttritionModel
from homeroom.periods import training_and_scoring_periods, training_period
from homeroom.session import map_concurrently
from homeroom.sources.schemas import STUDENT_ID
from homeroom.sources.storage import materialize
from homeroom.sources.warehouse import Warehouse

NUM_FOLDS = 3


class Forecast(NamedTuple):
    """The ``model``, prior-year ``training`` rows and current ``students`` for one run date."""

    run_date: date
    model: AttritionModel
    training: DataFrame
    students: DataFrame

    def scores(self) -> DataFrame:
        """Return the current students with ``log_odds`` and ``attrition_probability``."""
        return self.model.score(self.students)


def training_rows(
    warehouse: Warehouse, run_date: date, packed: bool = False
) -> DataFrame:
    """Return the materialized training set for ``run_date``; see ``stretches`` for ``packed``."""
    periods = [training_period(run_date)]
    return materialize(
        model_rows(warehouse, periods, build_daily_summary(warehouse, periods, packed))
    )


def in_fold(fold: int, folds: int) -> Column:
    """Return a predicate for students whose ID modulo ``folds`` (non-negative) equals ``fold``."""
    return pmod(STUDENT_ID, lit(folds)) == fold


def fit_without_fold(
    training: DataFrame,
    fold: int,
    folds: int,
    settings: BoostingConfig = BoostingConfig(),
) -> tuple[AttritionModel, DataFrame]:
    """Fit a model with ``fold`` held out, and return it along with the holdout rows."""
    is_holdout = in_fold(fold, folds)
    return fit_model(training.filter(~is_holdout), settings), training.filter(
        is_holdout
    )


def forecasts(
    warehouse: Warehouse,
    run_dates: Sequence[date],
    settings: BoostingConfig = BoostingConfig(),
) -> list[Forecast]:
    """Return one forecast per run date, sharing one scan and fitting the models concurrently."""
    periods = sorted(
        {
            period
            for run_date in run_dates
            for period in training_and_scoring_periods(run_date)
        }
    )
    features_df = materialize(model_rows(warehouse, periods))

    def fit_forecast(run_date: date) -> Forecast:
        training_df, scoring_df = (
            features_df.filter(col("run_date") == period.as_of)
            for period in training_and_scoring_periods(run_date)
        )
        return Forecast(
            run_date, fit_model(training_df, settings), training_df, scoring_df
        )

    runs_by_date = {
        run.run_date: run
        for run in map_concurrently(warehouse.spark, fit_forecast, set(run_dates))
    }
    return [runs_by_date[run_date] for run_date in run_dates]


def forecast(
    warehouse: Warehouse, run_date: date, model_path: str | None = None
) -> Forecast:
    """Return the forecast for ``run_date``, loading the model at ``model_path`` or fitting one."""
    if model_path is None:
        return forecasts(warehouse, [run_date])[0]
    training_df, scoring_df = (
        model_rows(warehouse, [period])
        for period in training_and_scoring_periods(run_date)
    )
    model = AttritionModel.load(warehouse.spark, model_path)
    return Forecast(run_date, model, training_df, materialize(scoring_df))
