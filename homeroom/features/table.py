"""Build the feature table for any number of periods in a single pass over the sources."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from homeroom.features import lookups
from homeroom.features.attendance import add_attendance_to_date, stretches
from homeroom.features.cohort import filter_enrolled, profile_summary, roster, with_term
from homeroom.features.sides import LookupProvider, build_lazy_lookups
from homeroom.functions.attendance import (
    DAY_COUNT_COLUMNS,
    STUDENT_STATUS_COLUMNS,
    totals_and_rates,
)
from homeroom.periods import Period
from homeroom.sources.schemas import STUDENT_ID
from homeroom.sources.warehouse import Warehouse

FEATURE_TABLE_SCHEMA = {
    "sa_scholar_id": "bigint",
    "last_sa_day": "date",
    "new_scholar": "boolean",
    "start_date": "date",
    "end_date": "date",
    "run_date": "date",
    "attrited": "boolean",
    "gender_female": "boolean",
    "ell_status": "boolean",
    "sped_status": "boolean",
    "frpl_status": "boolean",
    "tardy_percent": "double",
    "absent_percent": "double",
    "total_days": "bigint",
    "total_rep": "bigint",
    "total_sus": "bigint",
    "scholar_grade": "string",
    "school_name": "string",
    "address": "string",
    "commute": "int",
}

LABEL_SOURCES = ("daily_status", "scholar_profile", "term_calendar", "withdrawals")
MODEL_SOURCES = (*LABEL_SOURCES, "enrollment", "incidents", "commute")


class DailySummary(NamedTuple):
    """The daily status data needed for features, pre-aggregated to a few rows per student."""

    roster: DataFrame
    stretches: DataFrame


def build_daily_summary(
    warehouse: Warehouse, periods: Sequence[Period], packed: bool = False
) -> DailySummary:
    """Summarize the warehouse's ``daily_status`` table. See ``stretches`` for ``packed``."""
    daily = warehouse["daily_status"]
    return DailySummary(
        roster(daily, periods), stretches(daily, warehouse.terms, periods, packed)
    )


def build_cohort(warehouse: Warehouse, periods: Sequence[Period]) -> DataFrame:
    """Return one row per period, enrolled student and grade recorded on the as-of date."""
    roster_df = roster(warehouse["daily_status"], periods)
    return filter_enrolled(
        roster_df, profile_summary(warehouse["scholar_profile"]), periods
    )


def build_cohort_attendance(
    warehouse: Warehouse,
    periods: Sequence[Period],
    digest: DailySummary | None = None,
    sides: LookupProvider | None = None,
) -> DataFrame:
    """Return cohort rows that have term-to-date attendance, with day counts and student status."""
    digest = digest or build_daily_summary(warehouse, periods)
    sides = sides or build_lazy_lookups(warehouse, periods)
    students = filter_enrolled(digest.roster, sides("scholar_profile"), periods)
    return add_attendance_to_date(
        with_term(students, warehouse["term_calendar"]), digest.stretches
    )


def build_labelled_students(
    warehouse: Warehouse,
    periods: Sequence[Period],
    digest: DailySummary | None = None,
    sides: LookupProvider | None = None,
) -> DataFrame:
    """Build the feature table's base rows, with grade, term, status, attendance and outcome.

    Grades in which the student is an early leaver are excluded. If several remain, the earliest
    term start is chosen, with ties broken by the lexicographically smallest grade. Student status
    is the latest across all grades.
    """
    warehouse.open(*LABEL_SOURCES)
    sides = sides or build_lazy_lookups(warehouse, periods)
    cohort_attendance = build_cohort_attendance(warehouse, periods, digest, sides)
    outcomes_by_grade = lookups.with_outcome(cohort_attendance, sides("withdrawals"))
    group_keys = [STUDENT_ID, "as_of", "school_year", "gender_female", "last_sa_day"]
    grade_struct = struct(
        "start_date", "scholar_grade", "end_date", "attrited", *DAY_COUNT_COLUMNS
    )
    return (
        outcomes_by_grade.groupBy(*group_keys)
        .agg(
            F.min(when(~col("early_leaver"), grade_struct)).alias("grade"),
            F.min("standing").alias("standing"),
        )
        .filter(col("grade").isNotNull())
        .select(
            *group_keys,
            "grade.*",
            *(f"standing.{name}" for name in STUDENT_STATUS_COLUMNS),
        )
        .withColumns(totals_and_rates())
    )


def model_rows(
    warehouse: Warehouse,
    periods: Sequence[Period],
    digest: DailySummary | None = None,
    sides: LookupProvider | None = None,
) -> DataFrame:
    """Build the feature table without the home address, which no model or analysis needs.

    Pass a precomputed daily summary (``digest``) and lookups (``sides``) to avoid aggregating the
    source tables again.
    """
    warehouse.open(*MODEL_SOURCES)
    sides = sides or build_lazy_lookups(warehouse, periods)
    return (
        build_labelled_students(warehouse, periods, digest, sides)
        .transform(lookups.with_new_scholar, sides("enrollment"))
        .transform(lookups.with_conduct, sides("incidents"))
        .transform(lookups.with_commute, sides("commute"))
        .withColumnRenamed("as_of", "run_date")
        .select(*(column for column in FEATURE_TABLE_SCHEMA if column != "address"))
    )


def feature_table(warehouse: Warehouse, periods: Sequence[Period]) -> DataFrame:
    """Build the feature table with one row per student and period.

    The output follows ``FEATURE_TABLE_SCHEMA``, with the period's as-of date in ``run_date``.
    """
    features = lookups.with_address(
        model_rows(warehouse, periods), warehouse["contacts"]
    )
    return features.select(*FEATURE_TABLE_SCHEMA)
