"""Student lookup tables, each aggregated to one row per join key before joining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_first,
    inline,
    lit,
    struct,
    when,
)

from homeroom.functions.commute import (
    LAST_COMMUTE_BUCKET,
    commute_band,
    commute_text,
    parse_number,
)
from homeroom.functions.students import (
    has_attrited,
    is_early_leaver,
    is_new_student,
    is_reprimand,
    is_suspension,
)
from homeroom.operators.picks import first_row
from homeroom.periods import Period
from homeroom.sources.schemas import STUDENT_ID, STUDENT_YEAR_KEY


def last_days(withdrawals: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return the latest withdrawal date per student and school year, even after the as-of date.

    An undated record is treated as the latest, so it makes ``last_sa_day`` null.
    """
    has_no_null_dates = count("last_sa_day") == count("*")
    return (
        withdrawals.filter(_in_school_years(periods))
        .groupBy(*STUDENT_YEAR_KEY)
        .agg(
            when(has_no_null_dates, F.max("last_sa_day")).alias("last_sa_day"),
            count("*").alias("record_count"),
        )
    )


def enrollment_kinds(enrollment: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return the latest ``new_v_returning`` per student and school year; null dates rank latest."""
    order_by = [desc_nulls_first("date_key"), asc_nulls_last("new_v_returning")]
    latest = first_row(
        enrollment.filter(_in_school_years(periods)), STUDENT_YEAR_KEY, order_by
    )
    return latest.select(*STUDENT_YEAR_KEY, "new_v_returning")


def get_min_addresses(contacts: DataFrame) -> DataFrame:
    """Return each student's minimum raw address in code point order, or null if all are null."""
    return contacts.groupBy(STUDENT_ID).agg(F.min("address").alias("address"))


def commute_bands(commute: DataFrame) -> DataFrame:
    """Return the lowest commute bucket for each student."""
    valid_rows = commute.filter(col(STUDENT_ID).isNotNull())
    parsed = valid_rows.withColumn("seconds", parse_number(commute_text()))
    return parsed.groupBy(STUDENT_ID).agg(
        F.min(commute_band(col("seconds"))).alias("commute")
    )


def select_disciplinary_actions(incidents: DataFrame) -> DataFrame:
    """Select reprimands and suspensions with a student id and date, adding a ``suspended`` flag."""
    incident_type = col("incidenttype_nm")
    is_valid = col(STUDENT_ID).isNotNull() & col("incident_dt").isNotNull()
    return incidents.filter(
        is_valid & (is_reprimand(incident_type) | is_suspension(incident_type))
    ).select(STUDENT_ID, "incident_dt", is_suspension(incident_type).alias("suspended"))


def disciplinary_action_counts() -> list[Column]:
    """Return the ``total_rep`` and ``total_sus`` aggregates for ``select_disciplinary_actions``."""
    suspended = col("suspended")
    return [
        count_if(~suspended).alias("total_rep"),
        count_if(suspended).alias("total_sus"),
    ]


def conduct_to_date(incidents: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Count reprimands and suspensions per ``as_of`` date and student.

    Students with neither are omitted. Incidents are not deduplicated.
    """
    incident_date = col("incident_dt")
    min_date = min(
        min(period.reprimands_from, period.suspensions_from) for period in periods
    )
    max_date = max(period.as_of for period in periods)
    fields = ("as_of", "reprimands_from", "suspensions_from")
    date_ranges = [
        struct(*(lit(getattr(period, field)) for field in fields)) for period in periods
    ]
    reprimands_from = col("reprimands_from")
    suspensions_from = col("suspensions_from")
    range_start = when(col("suspended"), suspensions_from).otherwise(reprimands_from)
    return (
        select_disciplinary_actions(
            incidents.filter(incident_date.between(min_date, max_date))
        )
        .select("*", inline(array(*date_ranges)).alias(*fields))
        .filter(incident_date.between(range_start, col("as_of")))
        .groupBy("as_of", STUDENT_ID)
        .agg(*disciplinary_action_counts())
    )


def with_outcome(students: DataFrame, exits: DataFrame) -> DataFrame:
    """Join the ``last_days`` lookup to add ``last_sa_day``, ``attrited`` and ``early_leaver``.

    ``students`` must include term dates.
    """
    last_day = col("last_sa_day")
    return students.join(
        exits.drop("record_count"), STUDENT_YEAR_KEY, "left"
    ).withColumns(
        {
            "attrited": has_attrited(col("scholar_grade"), last_day, col("end_date")),
            "early_leaver": is_early_leaver(last_day, col("start_date")),
        }
    )


def with_new_scholar(students: DataFrame, kinds: DataFrame) -> DataFrame:
    """Join ``enrollment_kinds`` to add ``new_v_returning`` and the ``new_scholar`` flag."""
    is_new = is_new_student(col("new_v_returning"), col("scholar_grade"))
    return students.join(kinds, STUDENT_YEAR_KEY, "left").withColumn(
        "new_scholar", is_new
    )


def with_conduct(students: DataFrame, conduct: DataFrame) -> DataFrame:
    """Join ``conduct_to_date`` to add ``total_rep`` and ``total_sus``, defaulting to 0."""
    return students.join(conduct, ["as_of", STUDENT_ID], "left").fillna(
        0, ["total_rep", "total_sus"]
    )


def with_commute(students: DataFrame, bands: DataFrame) -> DataFrame:
    """Join ``commute_bands`` to add ``commute``, defaulting to the last bucket."""
    return students.join(bands, STUDENT_ID, "left").fillna(
        LAST_COMMUTE_BUCKET, ["commute"]
    )


def with_address(students: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add ``address``, which is null for students without one."""
    return students.join(get_min_addresses(contacts), STUDENT_ID, "left")


def _in_school_years(periods: Sequence[Period]) -> Column:
    years = sorted({period.school_year for period in periods})
    return col("school_year").isin(years) & col(STUDENT_ID).isNotNull()
