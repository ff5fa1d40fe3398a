"""Cohort selection: students enrolled on each as-of date, with their grade and term dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, lit, when

from homeroom.functions.dates import school_year_at
from homeroom.functions.students import is_female, normalize_grade
from homeroom.periods import Period
from homeroom.sources.schemas import STUDENT_ID


def roster(daily: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return the distinct (``as_of``, student, grade) rows recorded on the as-of dates."""
    is_as_of_date = col("date_key").isin([period.as_of for period in periods])
    return (
        daily.filter(is_as_of_date & col(STUDENT_ID).isNotNull())
        .select(
            col("date_key").alias("as_of"),
            STUDENT_ID,
            normalize_grade(col("scholar_grade")).alias("scholar_grade"),
        )
        .distinct()
    )


def profile_summary(profile: DataFrame) -> DataFrame:
    """Aggregate possibly conflicting profile records to one row per student.

    ``enrolled_until`` is the exclusive end date of enrollment, or null if no record shows that the
    student started. ``gender_female`` is true only if it is true for every record.
    """
    has_started = col("ispreregistered") == "No"
    enrollment_end = coalesce("last_sa_day", lit(date.max))
    return profile.groupBy(STUDENT_ID).agg(
        F.max(when(has_started, enrollment_end)).alias("enrolled_until"),
        bool_and(is_female(col("gender"))).alias("gender_female"),
    )


def filter_enrolled(
    roster_df: DataFrame, profiles: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Filter ``roster`` rows to students enrolled on the as-of date, per ``profile_summary``."""
    return (
        roster_df.join(profiles, STUDENT_ID)
        .filter(col("as_of") < col("enrolled_until"))
        .select(
            school_year_at(col("as_of"), periods).alias("school_year"),
            "as_of",
            STUDENT_ID,
            "scholar_grade",
            "gender_female",
        )
    )


def with_term(
    students: DataFrame, calendar: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``start_date`` and ``end_date``. The default inner join drops grades without a term."""
    return students.join(calendar, ["school_year", "scholar_grade"], how)
