"""Parse commute times, stored as strings of seconds, and bin them into ten-minute buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from homeroom.functions.basics import name_at

# Display labels for buckets 1 to 7.
COMMUTE_LABELS = (
    "0-10 min",
    "10-20 min",
    "20-30 min",
    "30-40 min",
    "40-50 min",
    "50-60 min",
    ">60 min",
)
LAST_COMMUTE_BUCKET = len(COMMUTE_LABELS)

# (exclusive lower, inclusive upper) bounds in seconds for buckets 1 to 6.
COMMUTE_BUCKET_BOUNDS = (
    (None, 599),
    (600, 1199),
    (1200, 1799),
    (1800, 2399),
    (2400, 2999),
    (3000, 3599),
)

# Decimal digits with an optional sign, fraction and exponent. A plain cast would also accept
# strings such as "NaN", "Infinity", "0x1p3" and "12d".
NUMBER_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, leaving whitespace-only strings unchanged."""
    return when(text != "", text)


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is not a decimal number."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_invalid_number(text: Column) -> Column:
    """Return whether a string is non-empty but not a valid number."""
    return empty_to_null(text).isNotNull() & ~text.rlike(NUMBER_PATTERN)


def commute_text() -> Column:
    """Return ``transit_time`` if non-empty, even if unparseable, otherwise ``walking_time``."""
    return coalesce(empty_to_null(col("transit_time")), col("walking_time"))


def commute_band(seconds: Column) -> Column:
    """Return the bucket (1 to 7) for a commute time.

    The last bucket is the fallback for longer commutes, nulls and values in the one-second gaps
    between ``COMMUTE_BUCKET_BOUNDS``.
    """
    cases = []
    for bucket, (lower_bound, upper_bound) in enumerate(COMMUTE_BUCKET_BOUNDS, start=1):
        above_lower_bound = lit(True) if lower_bound is None else seconds > lower_bound
        cases.append(when(above_lower_bound & (seconds <= upper_bound), bucket))
    return coalesce(*cases, lit(LAST_COMMUTE_BUCKET))


def commute_label(band: Column) -> Column:
    """Return a bucket's display label. Any value other than 1 to 7 gets the first label."""
    return coalesce(name_at(COMMUTE_LABELS, band - 1), lit(COMMUTE_LABELS[0]))
