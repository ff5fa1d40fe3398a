"""Source data and cohort audits that show which students are missing from the features and why."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from homeroom.features.cohort import profile_summary, with_term
from homeroom.features.lookups import last_days, with_outcome
from homeroom.features.table import build_daily_summary
from homeroom.functions import day_sets
from homeroom.functions.attendance import PRESENT, TARDY, has_status
from homeroom.functions.basics import is_true, name_at
from homeroom.functions.dates import school_year_at, year_start
from homeroom.functions.students import normalize_grade
from homeroom.operators.student_days import each_day, build_monthly_day_masks
from homeroom.periods import (
    STANDARD_RUN_DATE,
    TRAINING_LAG,
    Period,
    training_and_scoring_periods,
    training_period,
)
from homeroom.sources.schemas import STUDENT_ID
from homeroom.sources.storage import materialize
from homeroom.sources.warehouse import Warehouse


def run_date_readiness(
    spark: SparkSession,
    data_dir: str,
    first_run_date: date = date(2023, 8, 7),
    last_run_date: date = date(2024, 6, 21),
) -> DataFrame:
    """Check whether each run date in a school year has usable scoring and training cohorts.

    The training as-of date, 365 days earlier, falls on a different weekday and is often a
    non-school day with no cohort. A date is ``ready`` if its scoring cohort is non-empty and its
    training cohort contains both label classes.
    """
    first_period = training_period(first_run_date)
    last_period = training_period(last_run_date)
    if first_period.school_year != last_period.school_year:
        raise ValueError("The run dates must lie in one school year")
    day = col("date_key")
    in_range = day.between(first_run_date, last_run_date) | day.between(
        first_period.as_of, last_period.as_of
    )
    daily_counts = materialize(
        _daily_cohort_sizes(Warehouse(spark, data_dir), in_range, first_period)
    )
    scoring_days = daily_counts.drop("leavers").toDF("run_date", "scoring_students")
    training_days = daily_counts.toDF(
        "training_as_of", "training_students", "training_leavers"
    )

    run_dates = spark.range((last_run_date - first_run_date).days + 1).select(
        date_add(lit(first_run_date), col("id").cast("int")).alias("run_date")
    )
    count_columns = ["scoring_students", "training_students", "training_leavers"]
    scoring_count, training_count, leaver_count = map(col, count_columns)
    return (
        run_dates.withColumn("training_as_of", date_sub("run_date", TRAINING_LAG.days))
        .join(scoring_days, "run_date", "left")
        .join(training_days, "training_as_of", "left")
        .select("run_date", "training_as_of", *count_columns)
        .fillna(0, count_columns)
        .withColumn(
            "ready",
            (scoring_count > 0) & (leaver_count > 0) & (leaver_count < training_count),
        )
    )


def cohort_funnel(
    spark: SparkSession, data_dir: str, run_date: date = STANDARD_RUN_DATE
) -> DataFrame:
    """Report whether each student on an as-of date's roster is in the feature table, or why not.

    The outcome is the first filter the student fails, or ``included``. For a student listed in
    multiple grades, the grade that reaches the furthest funnel stage is used.
    """
    warehouse = Warehouse(spark, data_dir)
    periods = training_and_scoring_periods(run_date)
    daily_summary = build_daily_summary(warehouse, periods)
    attendance = daily_summary.stretches.select(
        col(STUDENT_ID).alias("attendee"), "date_key"
    )
    in_term = col("date_key").between(col("start_date"), least("end_date", "as_of"))
    profiles = profile_summary(warehouse["scholar_profile"]).withColumn(
        "profiled", lit(True)
    )
    enriched_roster = (
        daily_summary.roster.withColumn(
            "school_year", school_year_at(col("as_of"), periods)
        )
        .transform(with_term, warehouse["term_calendar"], "left")
        .transform(with_outcome, last_days(warehouse["withdrawals"], periods))
        .join(profiles, STUDENT_ID, "left")
        .join(attendance, (col(STUDENT_ID) == col("attendee")) & in_term, "left")
    )
    outcome_conditions = {
        "no_profile": col("profiled").isNull(),
        "preregistered": col("enrolled_until").isNull(),
        "already_left": col("enrolled_until") <= col("as_of"),
        "unknown_grade": col("start_date").isNull(),
        "no_valid_attendance": col("date_key").isNull(),
        "early_leaver": col("early_leaver"),
        "included": lit(True),
    }
    stage = coalesce(
        *(when(condition, i) for i, condition in enumerate(outcome_conditions.values()))
    )
    outcome = name_at(list(outcome_conditions), F.max(stage))
    return enriched_roster.groupBy("school_year", STUDENT_ID).agg(
        outcome.alias("outcome")
    )


def exit_date_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each student's exit date between the profile and withdrawals tables.

    The profile date determines cohort membership and the withdrawal date determines the label.
    Attendance after either date indicates that the date is wrong.
    """
    warehouse = Warehouse(spark, data_dir)
    attended_days = warehouse["daily_status"].filter(has_status(PRESENT, TARDY))

    def get_latest_dates(df: DataFrame, column: str, alias: str) -> DataFrame:
        return (
            df.dropna(subset=[STUDENT_ID, column])
            .groupBy(STUDENT_ID)
            .agg(F.max(column).alias(alias))
        )

    profile_date = col("profile_last_day")
    withdrawal_date = col("withdrawal_last_day")
    latest_withdrawals = get_latest_dates(
        warehouse["withdrawals"], "last_sa_day", "withdrawal_last_day"
    )
    attended_after_exit = col("last_attended") > least(profile_date, withdrawal_date)
    agreement = (
        when(withdrawal_date.isNull(), "profile_only")
        .when(profile_date.isNull(), "withdrawal_only")
        .when(profile_date == withdrawal_date, "same")
        .otherwise("different")
    )
    return (
        get_latest_dates(
            warehouse["scholar_profile"], "last_sa_day", "profile_last_day"
        )
        .join(latest_withdrawals, STUDENT_ID, "full")
        .join(
            get_latest_dates(attended_days, "date_key", "last_attended"),
            STUDENT_ID,
            "left",
        )
        .select(
            "*",
            agreement.alias("agreement"),
            datediff(withdrawal_date, profile_date).alias("gap_days"),
            is_true(attended_after_exit).alias("attended_after_exit"),
        )
    )


def observed_term_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer term dates per school and grade to validate the manually maintained calendar.

    A grade is in session on a day when at least half of its listed students attended.
    """
    warehouse = Warehouse(spark, data_dir)
    day = col("date_key")
    group_keys = ["school_year", "school_name", "scholar_grade"]
    daily_status = (
        warehouse["daily_status"]
        .filter(col("school_name").isNotNull())
        .withColumn("scholar_grade", normalize_grade(col("scholar_grade")))
    )
    monthly_masks = build_monthly_day_masks(
        daily_status, group_keys, attended=has_status(PRESENT, TARDY)
    )
    attendee_count = count_if(
        day_sets.mask_contains_day(col("month"), col("attended"), day)
    )
    return (
        each_day(monthly_masks, "month", "days")
        .groupBy(*group_keys, day)
        .agg((2 * attendee_count >= count("*")).alias("in_session"))
        .filter("in_session")
        .groupBy(*group_keys)
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            count("*").alias("session_days"),
        )
        .transform(with_term, warehouse["term_calendar"])
        .select(
            *group_keys,
            "first_day",
            "last_day",
            "session_days",
            datediff("first_day", "start_date").alias("start_shift"),
            datediff("last_day", "end_date").alias("end_shift"),
        )
    )


def missing_attendance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a student's school was open but the student has no daily status row.

    The student is excluded from the cohort on those days. Rows are expected between a student's
    first and last row at a school in a school year. A school counts as open if anyone attended.
    """
    warehouse = Warehouse(spark, data_dir)
    month = col("month")
    day_mask = col("days")
    monthly_masks = build_monthly_day_masks(
        warehouse["daily_status"], ["school_name"], attended=has_status(PRESENT, TARDY)
    )
    monthly_masks = materialize(monthly_masks)
    recorded_days = monthly_masks.groupBy(STUDENT_ID, month).agg(
        bit_or(day_mask).alias("listed")
    )
    masks_with_school = monthly_masks.filter(col("school_name").isNotNull())
    open_days = masks_with_school.groupBy("school_name", month).agg(
        bit_or("attended").alias("open")
    )
    enrollment_spans = (
        masks_with_school.groupBy(
            STUDENT_ID, "school_name", year_start(month).alias("year_start")
        )
        .agg(
            F.min(day_sets.first_day(month, day_mask)).alias("first_day"),
            F.max(day_sets.last_day(month, day_mask)).alias("last_day"),
        )
        .join(warehouse["scholar_profile"].select(STUDENT_ID).distinct(), STUDENT_ID)
    )
    first_day = col("first_day")
    last_day = col("last_day")
    span_months = sequence(
        trunc(first_day, "month"), last_day, expr("INTERVAL 1 MONTH")
    )
    expected_mask = col("open").bitwiseAND(
        day_sets.days_between(month, first_day, last_day)
    )
    gaps = (
        enrollment_spans.withColumn("month", explode(span_months))
        .join(open_days, ["school_name", "month"])
        .join(recorded_days, [STUDENT_ID, "month"], "left")
        .withColumn(
            "missing", expected_mask.bitwiseAND(bitwise_not(coalesce("listed", lit(0))))
        )
        .filter(col("missing") != 0)
    )
    return each_day(gaps, "month", "missing").select(
        STUDENT_ID, "school_name", "date_key"
    )


def _daily_cohort_sizes(
    warehouse: Warehouse, date_filter: Column, label_period: Period
) -> DataFrame:
    """Count enrolled ``students`` and ``leavers`` for each day matching ``date_filter``.

    Leavers are labelled using the school year of ``label_period``.
    """
    month, day = col("month"), col("date_key")
    enrolled_mask = col("days").bitwiseAND(
        day_sets.days_before_mask(month, col("enrolled_until"))
    )
    leaver_mask = when(col("attrited") & ~col("early_leaver"), enrolled_mask)
    monthly_masks = (
        build_monthly_day_masks(
            warehouse["daily_status"].filter(date_filter), ["scholar_grade"]
        )
        .join(profile_summary(warehouse["scholar_profile"]), STUDENT_ID)
        .filter(col("enrolled_until").isNotNull())
        .withColumn("scholar_grade", normalize_grade(col("scholar_grade")))
        .withColumn("school_year", lit(label_period.school_year))
        .transform(with_term, warehouse["term_calendar"], "left")
        .transform(with_outcome, last_days(warehouse["withdrawals"], [label_period]))
        .groupBy(STUDENT_ID, month)
        .agg(
            bit_or(enrolled_mask).alias("days"), bit_or(leaver_mask).alias("as_leaver")
        )
    )
    is_leaver = day_sets.mask_contains_day(month, col("as_leaver"), day)
    grouped_by_day = each_day(monthly_masks, "month", "days").groupBy(day)
    return grouped_by_day.agg(
        count("*").alias("students"), count_if(is_leaver).alias("leavers")
    )
