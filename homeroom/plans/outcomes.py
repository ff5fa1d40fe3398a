"""Observed attrition by school, grade, feature and time."""

from __future__ import annotations

import math
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    lit,
    product,
    sequence,
    struct,
    try_divide,
    when,
)

from homeroom.features.table import build_labelled_students, model_rows
from homeroom.functions.attendance import ABSENT, PRESENT, TARDY, has_status
from homeroom.functions.day_sets import DAYS_PER_WEEK
from homeroom.model.hazard import fit_cox, with_duration
from homeroom.model.levels import unpivot_feature_levels
from homeroom.model.scaling import NUMERIC_FEATURES, fit_scales, standardize_features
from homeroom.operators.joins import prefilter_facts
from homeroom.operators.scopes import aggregate_by_scope
from homeroom.periods import (
    STANDARD_RUN_DATE,
    Period,
    training_and_scoring_periods,
    training_period,
)
from homeroom.sources.schemas import STUDENT_ID, STUDENT_DAY_KEY
from homeroom.sources.storage import materialize
from homeroom.sources.warehouse import Warehouse


def attrition_rate_rollup(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Compute attrition rates by school, grade and overall for the training and scoring periods."""
    students = build_labelled_students(
        Warehouse(spark, data_dir), training_and_scoring_periods(run_date)
    )
    scopes = {
        "network": ["school_year"],
        "school": ["school_year", "school_name"],
        "grade": ["school_year", "scholar_grade"],
        "school_grade": ["school_year", "school_name", "scholar_grade"],
    }
    key_columns = ["school_year", "scope", "school_name", "scholar_grade"]
    rates = aggregate_by_scope(students, scopes, *_attrition_aggregates())
    return rates.select(*key_columns, "students", "leavers", "attrition_rate")


def attrition_by_feature_level(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Compute last year's attrition rate per feature level and its lift over the overall rate."""
    training_df = model_rows(Warehouse(spark, data_dir), [training_period(run_date)])
    grouped_levels = unpivot_feature_levels(training_df, "attrited").groupBy(
        "feature", "feature_value"
    )
    feature_window = Window.partitionBy("feature")
    overall_rate = F.sum("leavers").over(feature_window) / F.sum("students").over(
        feature_window
    )
    return grouped_levels.agg(*_attrition_aggregates()).withColumn(
        "lift", try_divide("attrition_rate", overall_rate)
    )


def retention_curves(
    spark: SparkSession, data_dir: str, as_of: date = date(2022, 9, 14)
) -> DataFrame:
    """Estimate each school's Kaplan-Meier retention curve for the students enrolled on ``as_of``.

    Students in grades whose term ends earlier are right-censored rather than counted as leavers.
    """
    students = build_labelled_students(Warehouse(spark, data_dir), [Period.on(as_of)])
    attrited = col("attrited")
    leaver_count = col("leavers")
    daily_counts = (
        with_duration(students, since="as_of")
        .groupBy("school_name", col("duration").alias("day_no"))
        .agg(count_if(attrited).alias("leavers"), count_if(~attrited).alias("censored"))
    )
    school_window = Window.partitionBy("school_name")
    at_risk = F.sum(leaver_count + col("censored")).over(
        school_window.orderBy(desc("day_no"))
    )
    retention_rate = product(1 - leaver_count / col("at_risk")).over(
        school_window.orderBy("day_no")
    )
    risk_table = daily_counts.select(
        "school_name", "day_no", at_risk.alias("at_risk"), leaver_count, "censored"
    )
    return risk_table.withColumn("retained", retention_rate)


def year_to_year_progression(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Count last year's students by outcome on the run date: promoted, held back, moved or left."""
    students = build_labelled_students(
        Warehouse(spark, data_dir), training_and_scoring_periods(run_date)
    )
    school_grade = struct("school_name", "scholar_grade")
    is_current = col("as_of") == run_date
    transitions = students.groupBy(STUDENT_ID).agg(
        F.max(when(~is_current, school_grade)).alias("then"),
        F.max(when(is_current, school_grade)).alias("now"),
    )
    grade_change = col("now.scholar_grade").try_cast("int") - col(
        "then.scholar_grade"
    ).try_cast("int")
    promoted = count_if(grade_change == 1)
    held_back = count_if(grade_change == 0)
    return (
        transitions.filter(col("then").isNotNull())
        .groupBy("then.school_name", "then.scholar_grade")
        .agg(
            F.count("*").alias("students"),
            promoted.alias("promoted"),
            held_back.alias("held_back"),
            (F.count("now") - promoted - held_back).alias("other_grade"),
            count_if(col("now").isNull()).alias("gone"),
            count_if(col("then.school_name") == col("now.school_name")).alias(
                "same_school"
            ),
        )
    )


def attendance_before_withdrawal(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    weeks: int = 12,
) -> DataFrame:
    """Aggregate absence and tardiness by the number of weeks before withdrawal.

    Week 0 ends on the student's last day. As in the features, duplicate rows are all counted.
    """
    warehouse = Warehouse(spark, data_dir)
    students = build_labelled_students(
        warehouse, training_and_scoring_periods(run_date)
    )
    leavers = materialize(
        students.filter("attrited").select("school_year", STUDENT_ID, "last_sa_day")
    )
    count_exprs = {
        "marked_days": F.count("*"),
        "absent_days": count_if(has_status(ABSENT)),
        "tardy_days": count_if(has_status(TARDY)),
    }
    daily_counts = (
        prefilter_facts(
            warehouse["daily_status"].filter(has_status(PRESENT, TARDY, ABSENT)),
            leavers,
        )
        .groupBy(*STUDENT_DAY_KEY)
        .agg(*(count.alias(name) for name, count in count_exprs.items()))
    )
    days_back = explode(sequence(lit(0), lit(weeks * DAYS_PER_WEEK - 1)))
    return (
        leavers.withColumn("days_back", days_back)
        .withColumn("date_key", date_sub("last_sa_day", "days_back"))
        .join(daily_counts, STUDENT_DAY_KEY)
        .groupBy(
            "school_year",
            (col("days_back") / DAYS_PER_WEEK).cast("int").alias("weeks_before"),
        )
        .agg(
            count_distinct(STUDENT_ID).alias("students"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
        .withColumn("absence_rate", col("absent_days") / col("marked_days"))
    )


def withdrawal_hazard_model(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Estimate the withdrawal hazard ratio per standard deviation of each numeric feature.

    Unlike the classifier, this Cox model uses last year's time to withdrawal as well as the label.
    """
    training_df = model_rows(Warehouse(spark, data_dir), [training_period(run_date)])
    survival_df = with_duration(training_df, since="run_date")
    survival_df = materialize(
        survival_df.select("duration", "attrited", *NUMERIC_FEATURES)
    )
    student_count, leaver_count = survival_df.agg(
        F.count("*"), count_if("attrited")
    ).first()
    coefficients = [0.0] * len(NUMERIC_FEATURES)
    if leaver_count:
        inputs = standardize_features(fit_scales(survival_df, NUMERIC_FEATURES)).alias(
            "inputs"
        )
        coefficients = fit_cox(
            materialize(survival_df.select("duration", "attrited", inputs)),
            len(coefficients),
        )
    sample_sizes = {"students": student_count, "leavers": leaver_count}
    hazard_ratios = [
        {"feature": name, "hazard_ratio": math.exp(coefficient), **sample_sizes}
        for name, coefficient in zip(NUMERIC_FEATURES, coefficients)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(hazard_ratios))


def _attrition_aggregates() -> list[Column]:
    student_count = F.count("*")
    leaver_count = count_if("attrited")
    rate = leaver_count / student_count
    return [
        student_count.alias("students"),
        leaver_count.alias("leavers"),
        rate.alias("attrition_rate"),
    ]
