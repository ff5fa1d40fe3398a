"""Jobs that build the training and scoring feature tables and their intermediate tables.

The intermediate tables cover both periods of a run, distinguished by ``school_year``.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, struct

from homeroom.features import lookups
from homeroom.features.attendance import filter_attendance_days
from homeroom.features.cohort import with_term
from homeroom.features.table import (
    FEATURE_TABLE_SCHEMA,
    build_cohort,
    build_cohort_attendance,
    feature_table,
    model_rows,
)
from homeroom.functions.attendance import STUDENT_STATUS_COLUMNS, totals_and_rates
from homeroom.functions.commute import commute_label, commute_text, is_invalid_number
from homeroom.functions.dates import local_timestamp_literal, school_year_at
from homeroom.operators.joins import join_lookup
from homeroom.periods import (
    STANDARD_RUN_DATE,
    training_and_scoring_periods,
    scoring_period,
    training_period,
)
from homeroom.sources.schemas import STUDENT_ID
from homeroom.sources.storage import materialize, new_folder, replace_table
from homeroom.sources.warehouse import Warehouse

COHORT_KEY = ("school_year", STUDENT_ID, "scholar_grade")


def training_features(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    school_year: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build and write the feature table for students enrolled 365 days before the run date.

    Attendance and incidents are counted only up to that date; ``attrited`` is the eventual outcome.
    ``school_year`` is the training year and defaults to the school year before the run date's.
    """
    features = feature_table(
        Warehouse(spark, data_dir), [training_period(run_date, school_year)]
    )
    return replace_table(features, output or new_folder(spark, "training-features"))


def scoring_features(
    spark: SparkSession,
    data_dir: str,
    run_date: date = STANDARD_RUN_DATE,
    school_year: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build and write the feature table for students enrolled on the run date."""
    features = feature_table(
        Warehouse(spark, data_dir), [scoring_period(run_date, school_year)]
    )
    return replace_table(features, output or new_folder(spark, "scoring-features"))


def point_in_time_features(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Rebuild the training features from the data available on their as-of date.

    The standard training table includes late-arriving attendance and incidents and later
    enrollment records, none of which are available at scoring time. ``changed_by_hindsight``
    flags the students affected by this data leakage.
    """
    warehouse = Warehouse(spark, data_dir)
    period = training_period(run_date)
    loaded_by_cutoff = col("loaded_at") <= local_timestamp_literal(
        datetime.combine(period.as_of, time.max)
    )
    snapshot = warehouse.replacing(
        daily_status=warehouse.raw("daily_status").filter(loaded_by_cutoff),
        incidents=warehouse.raw("incidents").filter(loaded_by_cutoff),
        enrollment=warehouse.raw("enrollment").filter(col("date_key") <= period.as_of),
    )
    snapshot_features = model_rows(snapshot, [period])
    current_features = model_rows(warehouse, [period])
    row_struct = struct(*current_features.columns)
    return (
        snapshot_features.join(
            current_features.select(STUDENT_ID, row_struct.alias("in_hindsight")),
            STUDENT_ID,
            "left",
        )
        .withColumn("changed_by_hindsight", ~row_struct.eqNullSafe(col("in_hindsight")))
        .transform(lookups.with_address, warehouse["contacts"])
        .select(*FEATURE_TABLE_SCHEMA, "changed_by_hindsight")
    )


def enrolled_cohort(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """List the students enrolled on each as-of date, with one row per student and grade."""
    students = build_cohort(
        Warehouse(spark, data_dir), training_and_scoring_periods(run_date)
    )
    return students.select("school_year", "as_of", STUDENT_ID, "scholar_grade")


def cohort_history(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Extract the daily rows used to compute each enrolled student's attendance rates.

    Returns attendance rows from the term start to the as-of date, including duplicates. Each row
    takes the student's grade on the as-of date, regardless of the grade in the source row.
    """
    warehouse = Warehouse(spark, data_dir)
    periods = training_and_scoring_periods(run_date)
    students = materialize(
        with_term(build_cohort(warehouse, periods), warehouse["term_calendar"])
    )
    daily_columns = [
        "date_key",
        *STUDENT_STATUS_COLUMNS,
        "attendance_status",
        "excused",
    ]
    attendance_days = filter_attendance_days(
        warehouse["daily_status"], warehouse.terms, periods
    )
    return (
        join_lookup(
            attendance_days.select(STUDENT_ID, *daily_columns), students, STUDENT_ID
        )
        .filter(col("date_key").between(col("start_date"), least("end_date", "as_of")))
        .select(*COHORT_KEY, "start_date", "end_date", *daily_columns)
    )


def attendance_rates(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Compute each enrolled student's attendance counts and tardy and absence rates to date."""
    counts = build_cohort_attendance(
        Warehouse(spark, data_dir), training_and_scoring_periods(run_date)
    )
    return counts.withColumns(totals_and_rates()).select(
        *COHORT_KEY,
        "present_days",
        "tardy_days",
        "total_for_tardy",
        "absent_days",
        "excused_absent_days",
        "total_days",
        "tardy_percent",
        "absent_percent",
    )


def latest_status(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Look up each enrolled student's school and support flags on their last attendance day."""
    attendance_by_grade = build_cohort_attendance(
        Warehouse(spark, data_dir), training_and_scoring_periods(run_date)
    )
    latest_statuses = attendance_by_grade.groupBy("school_year", STUDENT_ID).agg(
        F.min("standing").alias("standing")
    )
    status_fields = (
        f"standing.{name}" for name in ("date_key", *STUDENT_STATUS_COLUMNS)
    )
    return latest_statuses.select("school_year", STUDENT_ID, *status_fields)


def latest_withdrawal(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Deduplicate withdrawals to one exit date per student and school year."""
    return lookups.last_days(
        Warehouse(spark, data_dir)["withdrawals"],
        training_and_scoring_periods(run_date),
    )


def attrition_labels(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Label whether each enrolled student withdrew before term end, and flag first-week exits."""
    warehouse = Warehouse(spark, data_dir)
    periods = training_and_scoring_periods(run_date)
    return (
        with_term(build_cohort(warehouse, periods), warehouse["term_calendar"])
        .transform(
            lookups.with_outcome, lookups.last_days(warehouse["withdrawals"], periods)
        )
        .select(
            *COHORT_KEY,
            "start_date",
            "end_date",
            "last_sa_day",
            "attrited",
            "early_leaver",
        )
    )


def new_scholar_flags(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Classify students as new or returning based on their latest enrollment record and grade."""
    warehouse = Warehouse(spark, data_dir)
    periods = training_and_scoring_periods(run_date)
    return (
        build_cohort(warehouse, periods)
        .filter(col("scholar_grade").isNotNull())
        .transform(
            lookups.with_new_scholar,
            lookups.enrollment_kinds(warehouse["enrollment"], periods),
        )
        .select(*COHORT_KEY, "new_v_returning", "new_scholar")
    )


def first_address(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Select one mailing address per student who has contacts and is enrolled in either period."""
    warehouse = Warehouse(spark, data_dir)
    students = build_cohort(warehouse, training_and_scoring_periods(run_date))
    return lookups.get_min_addresses(warehouse["contacts"]).join(
        students, STUDENT_ID, "left_semi"
    )


def commute_buckets(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Assign each student a ten-minute commute bucket and quarantine rows with unparseable times.

    Quarantined rows are still counted as unknown commutes in the last bucket.
    """
    commute = Warehouse(spark, data_dir)["commute"]
    invalid_rows = commute.filter(is_invalid_number(commute_text()))
    replace_table(invalid_rows, quarantine or new_folder(spark, "commute-quarantine"))
    label = commute_label(col("commute"))
    return lookups.commute_bands(commute).withColumn("commute_label", label)


def incident_counts(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Count each student's reprimands and suspensions from the year's start to the as-of date."""
    periods = training_and_scoring_periods(run_date)
    counts = lookups.conduct_to_date(Warehouse(spark, data_dir)["incidents"], periods)
    school_year = school_year_at(col("as_of"), periods).alias("school_year")
    return counts.select(school_year, STUDENT_ID, "total_rep", "total_sus")
