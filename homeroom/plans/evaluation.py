"""Backtests that compare a past run's predictions with actual attrition by the end of that year."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from homeroom.features.sides import filter_lookups, build_lazy_lookups
from homeroom.features.table import model_rows
from homeroom.functions.risk import RISK_BANDS, predicts_leaving, risk_band_index
from homeroom.functions.students import has_attrited
from homeroom.model.boosting import fit_model
from homeroom.model.bootstrap import bootstrap_intervals
from homeroom.model.ensemble import AttritionModel
from homeroom.model.forecast import forecast, forecasts, training_rows
from homeroom.model.metrics import compute_classification_metrics
from homeroom.operators.joins import prefilter_facts
from homeroom.operators.running import with_running_totals
from homeroom.periods import STANDARD_RUN_DATE, Period, dates_between, scoring_period
from homeroom.sources.schemas import STUDENT_ID
from homeroom.sources.storage import materialize
from homeroom.sources.warehouse import Warehouse

AUDITED_ATTRIBUTES = ("gender_female", "ell_status", "sped_status", "frpl_status")


def backtest_metrics(
    spark: SparkSession,
    data_dir: str,
    run_dates: tuple[date, ...] = (
        date(2023, 10, 18),
        date(2024, 1, 17),
        date(2024, 4, 17),
    ),
) -> DataFrame:
    """Compute classification metrics for each run date's model, trained on the previous year."""
    runs = forecasts(Warehouse(spark, data_dir), sorted(set(run_dates)))
    training_sizes = [
        {"run_date": run.run_date, "training_rows": run.model.training_rows}
        for run in runs
    ]
    scores = reduce(DataFrame.union, (run.scores() for run in runs))
    return (
        spark.createDataFrame(pa.Table.from_pylist(training_sizes))
        .join(compute_classification_metrics(scores, ["run_date"]), "run_date", "left")
        .fillna(0, ["students", "leavers", "true_positives", "false_positives"])
    )


def risk_band_calibration(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Compare the mean predicted probability with the observed attrition rate per risk band."""
    scores = forecast(Warehouse(spark, data_dir), run_date, model_path).scores()
    probability = col("attrition_probability")
    attrited = col("attrited")

    def aggregate_band(band_index: int, band_name: str) -> Column:
        in_band = col("level") == band_index
        student_count = count_if(in_band)
        leaver_count = count_if(in_band & attrited)
        return struct(
            lit(band_name).alias("attrition_risk"),
            student_count.alias("students"),
            leaver_count.alias("leavers"),
            avg(when(in_band, probability)).alias("mean_probability"),
            try_divide(leaver_count, student_count).alias("observed_rate"),
        )

    totals = scores.withColumn("level", risk_band_index(probability)).agg(
        array(*(aggregate_band(i, name) for i, name in enumerate(RISK_BANDS))).alias(
            "bands"
        ),
        count("*").alias("all_students"),
        count_if(attrited).alias("all_leavers"),
    )
    return totals.select(inline("bands"), "all_students", "all_leavers")


def outreach_gains(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Compute cumulative gains: leavers reached by contacting the top 1% to 100% by risk."""
    run = forecast(Warehouse(spark, data_dir), run_date, model_path)
    probability = col("attrition_probability")
    contacted = col("contacted")
    leavers_reached = col("leavers_reached")
    scores = materialize(run.scores().select(STUDENT_ID, probability, "attrited"))
    student_count, leaver_count = scores.agg(count("*"), count_if("attrited")).first()
    ranked = with_running_totals(
        scores,
        [probability.desc(), STUDENT_ID],
        contacted=lit(1),
        leavers_reached=col("attrited").cast("int"),
    )
    list_sizes = [(student_count * percent + 99) // 100 for percent in range(1, 101)]
    return (
        ranked.filter(contacted.isin(list_sizes))
        .select("*", posexplode(lit(list_sizes)).alias("index", "list_size"))
        .filter(col("list_size") == contacted)
        .select(
            (col("index") + 1).alias("top_percent"),
            contacted,
            leavers_reached,
            lit(leaver_count).cast("long").alias("all_leavers"),
            probability.alias("min_probability"),
            try_divide(leavers_reached, lit(leaver_count)).alias("recall"),
            (leavers_reached / contacted).alias("hit_rate"),
        )
    )


def warning_lead_times(
    spark: SparkSession,
    data_dir: str,
    first_run_date: date = date(2023, 8, 9),
    last_run_date: date = date(2024, 6, 19),
    model_date: date = STANDARD_RUN_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Compute how many weeks before withdrawal each leaver first reached each risk band.

    A single model, trained for ``model_date`` or loaded from ``model_path``, scores every week
    before a leaver's exit date. A score counts toward its own band and all lower bands.
    ``first_reached`` is null for a band that was never reached.
    """
    warehouse = Warehouse(spark, data_dir)
    if model_path is None:
        model = fit_model(training_rows(warehouse, model_date))
    else:
        model = AttritionModel.load(spark, model_path)
    weekly_periods = [
        scoring_period(day) for day in dates_between(first_run_date, last_run_date, 7)
    ]
    scores = model.score(_model_rows_before_withdrawal(warehouse, weekly_periods))

    def aggregate_band(band_index: int, band_name: str) -> Column:
        reached_date = when(col("level") >= band_index, col("run_date"))
        return struct(
            lit(band_name).alias("attrition_risk"),
            "last_sa_day",
            count("*").alias("scored_weeks"),
            count(reached_date).alias("weeks_reached"),
            F.min(reached_date).alias("first_reached"),
            min_by("attrition_probability", reached_date).alias(
                "attrition_probability"
            ),
        )

    lead_weeks = floor(datediff("last_sa_day", "first_reached") / 7).cast("int")
    return (
        scores.withColumn("level", risk_band_index(col("attrition_probability")))
        .groupBy(STUDENT_ID, "last_sa_day")
        .agg(
            array(
                *(aggregate_band(i, name) for i, name in enumerate(RISK_BANDS))
            ).alias("bands")
        )
        .select(STUDENT_ID, inline("bands"))
        .withColumn("lead_weeks", lead_weeks)
    )


def subgroup_error_audit(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Compare true and false positive rates by gender, language, disability and income group."""
    scores = forecast(Warehouse(spark, data_dir), run_date, model_path).scores()
    probability = col("attrition_probability")
    attrited = col("attrited")
    flagged = predicts_leaving(probability)
    group_value = coalesce(col("flag").cast("string"), lit("unknown"))
    return (
        scores.unpivot(
            [probability, attrited], list(AUDITED_ATTRIBUTES), "attribute", "flag"
        )
        .groupBy("attribute", group_value.alias("group_value"))
        .agg(
            count("*").alias("students"),
            count_if(attrited).alias("leavers"),
            count_if(flagged).alias("flagged"),
            avg(probability).alias("mean_probability"),
            avg(when(attrited, flagged.cast("int"))).alias("true_positive_rate"),
            avg(when(~attrited, flagged.cast("int"))).alias("false_positive_rate"),
        )
    )


def bootstrap_backtest_intervals(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    model_path: str | None = None,
    resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute bootstrap confidence intervals for each school's ROC AUC and error rate.

    The intervals help distinguish poor model fit from sampling noise at small schools.
    """
    scores = forecast(Warehouse(spark, data_dir), run_date, model_path).scores()
    return bootstrap_intervals(scores, "school_name", resamples, confidence, seed)


def _model_rows_before_withdrawal(
    warehouse: Warehouse, periods: Sequence[Period]
) -> DataFrame:
    """Return the ``model_rows`` of leavers for the as-of dates before their exit date.

    Features are computed independently per student, so the inputs are prefiltered to students
    with a withdrawal that would count as attrition in at least one grade.
    """
    lookups = build_lazy_lookups(warehouse, periods)
    exit_date = col("last_sa_day")
    withdrawals = lookups("withdrawals").join(
        broadcast(warehouse["term_calendar"]), "school_year"
    )
    attrition_candidates = withdrawals.filter(
        has_attrited(col("scholar_grade"), exit_date, col("end_date"))
    )
    student_ids = materialize(attrition_candidates.select(STUDENT_ID).distinct())
    filtered_warehouse = warehouse.replacing(
        daily_status=prefilter_facts(warehouse.raw("daily_status"), student_ids)
    )
    features = model_rows(
        filtered_warehouse, periods, sides=filter_lookups(lookups, student_ids)
    )
    return features.filter(col("attrited") & (col("run_date") < exit_date))
