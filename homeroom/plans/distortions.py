"""Measure how known data quality issues and business rules distort report and model features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, bool_or, col, count, datediff, trunc, when

from homeroom.features.attendance import stretches
from homeroom.features.table import (
    build_cohort_attendance,
    build_daily_summary,
    build_labelled_students,
)
from homeroom.functions.attendance import is_student_day, totals_and_rates
from homeroom.functions.commute import (
    LAST_COMMUTE_BUCKET,
    commute_band,
    commute_text,
    is_invalid_number,
    parse_number,
)
from homeroom.operators.student_days import latest_per_day
from homeroom.periods import STANDARD_RUN_DATE, scoring_period
from homeroom.sources.schemas import STUDENT_ID, conform_columns
from homeroom.sources.warehouse import Warehouse

HOUR_SECONDS = 3600

ATTENDANCE_FEATURES = ("total_days", "tardy_percent", "absent_percent")

# Load delay thresholds in days. The fraction of rows loaded within each one is reported.
DELAY_BUCKETS = {
    "same_day": 0,
    "within_a_day": 1,
    "within_a_week": 7,
    "within_a_month": 30,
}


def long_commute_reasons(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Count current students in the over-an-hour commute bucket by school and reason.

    This last bucket also holds times on a bucket ``boundary``, unparseable (``unreadable``) times
    and missing (``unknown``) times, so only ``long`` indicates a commute over an hour. A student
    with multiple rows gets the first matching reason in the order boundary, long, unreadable.
    """
    warehouse = Warehouse(spark, data_dir)
    seconds = col("seconds")
    reason = (
        when(F.min(commute_band(seconds)) < LAST_COMMUTE_BUCKET, "shorter")
        .when(F.min(seconds) <= HOUR_SECONDS, "boundary")
        .when(count(seconds) > 0, "long")
        .when(bool_or(is_invalid_number(commute_text())), "unreadable")
    )
    parsed_commutes = warehouse["commute"].withColumn(
        "seconds", parse_number(commute_text())
    )
    return (
        build_labelled_students(warehouse, [scoring_period(run_date)])
        .join(
            parsed_commutes.groupBy(STUDENT_ID).agg(reason.alias("reason")),
            STUDENT_ID,
            "left",
        )
        .fillna("unknown", ["reason"])
        .filter(col("reason") != "shorter")
        .groupBy("school_name", "reason")
        .agg(count("*").alias("students"))
    )


def repeated_day_effects(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """List the current students whose attendance features change when daily rows are deduplicated.

    The features count every daily row, including duplicates and rows superseded by a correction.
    The ``settled_`` columns use only the most recently loaded row per student and day.
    """
    warehouse = Warehouse(spark, data_dir)
    periods = [scoring_period(run_date)]
    daily_summary = build_daily_summary(warehouse, periods)
    join_keys = [STUDENT_ID, "scholar_grade"]
    deduped_days = conform_columns(latest_per_day(warehouse.raw("daily_status")))
    deduped_summary = daily_summary._replace(
        stretches=stretches(deduped_days, warehouse.terms, periods)
    )
    original_features, deduped_features = (
        build_cohort_attendance(warehouse, periods, summary)
        .withColumns(totals_and_rates())
        .select(*join_keys, *ATTENDANCE_FEATURES)
        for summary in (daily_summary, deduped_summary)
    )
    deduped_columns = [f"settled_{name}" for name in ATTENDANCE_FEATURES]
    joined = original_features.join(
        deduped_features.toDF(*join_keys, *deduped_columns), join_keys, "left"
    ).fillna(0, deduped_columns)
    return joined.filter(array(*ATTENDANCE_FEATURES) != array(*deduped_columns))


def attendance_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the warehouse load delay of attendance rows by school and month.

    A student whose row for the run date has not been loaded is missing from that day's report.
    """
    delay = col("delay")
    loaded_fractions = (
        avg((delay <= days).cast("int")).alias(name)
        for name, days in DELAY_BUCKETS.items()
    )
    return (
        Warehouse(spark, data_dir)["daily_status"]
        .filter(is_student_day())
        .withColumn("delay", datediff(col("loaded_at").cast("date"), "date_key"))
        .groupBy("school_name", trunc("date_key", "month").alias("month_start"))
        .agg(
            count("*").alias("daily_rows"),
            *loaded_fractions,
            F.max(delay).alias("longest_delay_days"),
        )
    )
