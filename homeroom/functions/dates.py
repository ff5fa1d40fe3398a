"""Expressions for parsing dates and mapping them to months and school years."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    map_from_arrays,
    regexp_extract,
    substring,
    try_make_timestamp_ntz,
)

from homeroom.periods import SCHOOL_YEAR_START_MONTH, Period

US_DATE_PATTERN = r"\A(\d{1,2})-(\d{1,2})-(\d{4})\z"


def parse_us_date(text: Column) -> Column:
    """Parse a month-day-year string such as ``8-7-2023``, returning null for invalid dates.

    Fields are extracted with a regex because, depending on the session's parser policy, Spark's
    date patterns either raise on invalid dates or roll them over into another month.
    """
    month, day, year = (
        regexp_extract(text, US_DATE_PATTERN, group).try_cast("int")
        for group in (1, 2, 3)
    )
    midnight = [lit(0)] * 3
    return try_make_timestamp_ntz(year, month, day, *midnight).cast("date")


def local_timestamp_literal(timestamp: datetime) -> Column:
    """Build a literal comparable with ``loaded_at`` regardless of system or session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def year_start(day: Column) -> Column:
    """Return the starting calendar year of the school year that contains ``day``."""
    return F.year(day) - (F.month(day) < SCHOOL_YEAR_START_MONTH).cast("int")


def school_start_year(school_year: Column) -> Column:
    """Extract the starting calendar year from a school year label such as ``2023-2024``."""
    return substring(school_year, 1, 4).cast("int")


def year_month_key(day: Column) -> Column:
    """Return the date's month as a ``yyyyMM`` integer, such as 202401."""
    return F.year(day) * 100 + F.month(day)


def school_year_at(as_of: Column, periods: Sequence[Period]) -> Column:
    """Look up the school year of the period that ends on ``as_of``."""
    year_by_as_of = {period.as_of: period.school_year for period in periods}
    if len(year_by_as_of) < len(periods):
        raise ValueError("Periods that are built together must end on different days")
    return map_from_arrays(lit(list(year_by_as_of)), lit(list(year_by_as_of.values())))[
        as_of
    ]
