"""Integer bitmasks that represent sets of days within a week or month.

Bit ``n`` represents the date ``n`` days after ``start``. ``bit_or`` unions masks in a plain hash
aggregate, so a student's daily rows are deduplicated and reduced to one row per week or month
before any shuffle. ``bit_count`` returns the number of days in a mask.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_add,
    datediff,
    getbit,
    greatest,
    least,
    length,
    lit,
    when,
)

DAYS_PER_WEEK = 7
MAX_DAYS_PER_MONTH = 31


def single_day_mask(start: Column, day: Column) -> Column:
    """Return a mask with only the bit for ``day`` set."""
    return _bit(datediff(day, start))


def day_mask_from_conditions(conditions: Iterable[Column]) -> Column:
    """Return a mask with bit ``n`` set if the ``n``-th condition is true."""
    return sum(
        when(condition, 1 << offset).otherwise(0)
        for offset, condition in enumerate(conditions)
    )


def days_before_mask(start: Column, day: Column) -> Column:
    """Return a mask of all days before ``day``, which may be outside the week or month."""
    return (
        _bit(greatest(lit(0), least(lit(MAX_DAYS_PER_MONTH), datediff(day, start)))) - 1
    )


def days_between(start: Column, first: Column, last: Column) -> Column:
    """Return a mask of the days ``first`` to ``last`` inclusive. Requires ``first <= last``."""
    return days_before_mask(start, date_add(last, 1)) - days_before_mask(start, first)


def first_day(start: Column, days: Column) -> Column:
    """Return the earliest date in a mask, or null if the mask is empty."""
    return last_day(start, days.bitwiseAND(-days))


def last_day(start: Column, days: Column) -> Column:
    """Return the latest date in a mask, or null if the mask is empty."""
    return when(days != 0, date_add(start, length(F.bin(days)) - 1))


def mask_contains_day(start: Column, days: Column, day: Column) -> Column:
    """Return whether a mask contains ``day``, which must be within the mask's week or month."""
    return getbit(days, datediff(day, start)) == 1


def _bit(offset: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), offset)
