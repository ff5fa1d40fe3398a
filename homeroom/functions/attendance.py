"""Attendance codes and expressions for counts, rates and student status over daily status rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, unix_date

from homeroom.functions.basics import share

PRESENT = "P"
TARDY = "T"
ABSENT = "A"
NOT_TAKEN = "N/A"
EXCUSED, UNEXCUSED = "True", "False"

DAY_COUNT_COLUMNS = ("present_days", "tardy_days", "absent_days", "excused_absent_days")

# A student's school and support program flags, in tie-breaking order.
STUDENT_STATUS_COLUMNS = ("school_name", "ell_status", "sped_status", "frpl_status")


def has_status(*codes: str) -> Column:
    """Return whether the attendance status exactly matches one of ``codes``."""
    return col("attendance_status").isin(*codes)


def is_student_day() -> Column:
    """Return whether a daily row has a non-null student id and date."""
    return col("sa_scholar_id").isNotNull() & col("date_key").isNotNull()


def attendance_was_taken() -> Column:
    """Return whether the attendance status is not ``N/A``, or null if the status is null."""
    return col("attendance_status") != NOT_TAKEN


def is_unexcused_absence() -> Column:
    """Return whether a daily row is an absence explicitly marked as unexcused."""
    return has_status(ABSENT) & (col("excused") == UNEXCUSED)


def day_count_conditions() -> list[Column]:
    """Return the row predicate for each of ``DAY_COUNT_COLUMNS``, in the same order."""
    is_excused_absence = has_status(ABSENT) & (col("excused") == EXCUSED)
    return [
        has_status(PRESENT),
        has_status(TARDY),
        is_unexcused_absence(),
        is_excused_absence,
    ]


def day_counts() -> list[Column]:
    """Return the aggregate expressions for ``DAY_COUNT_COLUMNS``.

    Other attendance codes and absences with a null or invalid ``excused`` value are not counted.
    """
    return [
        count_if(condition).alias(name)
        for name, condition in zip(DAY_COUNT_COLUMNS, day_count_conditions())
    ]


def totals_and_rates() -> dict[str, Column]:
    """Return the totals and rates derived from ``DAY_COUNT_COLUMNS``.

    The two "percent" columns are fractions from 0 to 1, rounded half up to four decimal places. The
    tardy rate is relative to days attended. The absence rate is unexcused absences over total days.
    """
    present, tardy, absent, excused = map(col, DAY_COUNT_COLUMNS)
    attended = present + tardy
    total = attended + absent + excused
    return {
        "total_for_tardy": attended,
        "total_days": total,
        "tardy_percent": F.round(share(tardy, attended), 4),
        "absent_percent": F.round(share(absent, total), 4),
    }


def latest_status_sort_key() -> Column:
    """Build a struct of ``date_key`` and student status whose ``min`` is the latest status.

    Ties are broken by ``STUDENT_STATUS_COLUMNS`` in order, ascending with nulls last.
    """
    fields = [(-unix_date("date_key")).alias("age"), col("date_key")]
    for name in STUDENT_STATUS_COLUMNS:
        fields += [col(name).isNull().alias(f"no_{name}"), col(name)]
    return struct(*fields)
