"""Business rules for student grade, new or returning status, gender, discipline and outcome."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import datediff, when

from homeroom.functions.basics import is_true

KINDERGARTEN = "0"
KINDERGARTEN_NAME = "K"
SENIOR_GRADE = "12"
KNOWN_GRADES = (KINDERGARTEN_NAME, *(str(grade) for grade in range(13)))

# Students in these grades default to new when ``new_v_returning`` is missing.
NEW_BY_DEFAULT_GRADES = ("1", "2", "3", "4")

# Withdrawals within this many calendar days (five school days) of term start are not attrition.
GRACE_DAYS = 7


def normalize_grade(grade: Column) -> Column:
    """Map grade ``K`` to ``0``, leaving other values unchanged."""
    return when(grade == KINDERGARTEN_NAME, KINDERGARTEN).otherwise(grade)


def display_grade(grade: Column) -> Column:
    """Map grade ``0`` to ``K``, leaving other values unchanged."""
    return when(grade == KINDERGARTEN, KINDERGARTEN_NAME).otherwise(grade)


def is_new_student(new_v_returning: Column, grade: Column) -> Column:
    """Return whether this is the student's first year in the school network. Never null."""
    is_new_by_default = new_v_returning.isNull() & grade.isin(*NEW_BY_DEFAULT_GRADES)
    return is_true(
        (new_v_returning == "New") | (grade == KINDERGARTEN) | is_new_by_default
    )


def is_female(gender: Column) -> Column:
    """Return whether the gender is exactly ``Female``. Never null."""
    return gender.eqNullSafe("Female")


def is_reprimand(incident_type: Column) -> Column:
    """Return whether an incident is any type of reprimand."""
    return incident_type.startswith("REPRIMAND")


def is_suspension(incident_type: Column) -> Column:
    """Whether an incident is a suspension; an ``IN-SCHOOL SUSPENSION`` is not."""
    return incident_type.startswith("SUSPENSION")


def has_attrited(grade: Column, last_day: Column, term_end: Column) -> Column:
    """Return whether the student withdrew before the end of the term. Never null.

    Graduates are recorded as leaving the day before term end, so seniors get a one-day tolerance.
    """
    tolerance_days = when(grade == SENIOR_GRADE, 1).when(grade.isNotNull(), 0)
    return is_true(datediff(term_end, last_day) > tolerance_days)


def is_early_leaver(
    last_day: Column, term_start: Column, grace_days: int = GRACE_DAYS
) -> Column:
    """Return whether the student withdrew before ``term_start`` plus ``grace_days``. Never null."""
    return is_true(datediff(last_day, term_start) < grace_days)
