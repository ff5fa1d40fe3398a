"""Term-to-date attendance for each student and as-of date.

The date range depends on the student's grade on the as-of date, which is not available on a daily
row. To avoid joining daily rows to the cohort, they are pre-aggregated into *segments* (the
``stretch`` column): date ranges split at every term start, term end and as-of date. A segment is
either fully inside or fully outside a student's range, so only a few aggregates per student are
joined, and a single scan covers any number of as-of dates.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    explode,
    lead,
    lit,
    shiftleft,
    shiftright,
    unix_date,
    when,
)

from homeroom.functions.attendance import (
    DAY_COUNT_COLUMNS,
    STUDENT_STATUS_COLUMNS,
    attendance_was_taken,
    latest_status_sort_key,
    day_counts,
    day_count_conditions,
)
from homeroom.periods import Period
from homeroom.sources.schemas import STUDENT_ID

SEGMENT_KEYS = (STUDENT_ID, "stretch", *STUDENT_STATUS_COLUMNS)


def filter_attendance_days(
    daily: DataFrame, terms: Sequence[Row], periods: Sequence[Period]
) -> DataFrame:
    """Keep rows with attendance taken between a period's earliest term start and its as-of date."""
    latest_as_of_by_year = {
        period.school_year: period.as_of for period in sorted(periods)
    }
    range_conditions = [
        col("date_key").between(min(start_dates), as_of)
        for year, as_of in latest_as_of_by_year.items()
        if (
            start_dates := [
                term.start_date for term in terms if term.school_year == year
            ]
        )
    ]
    in_any_range = reduce(operator.or_, range_conditions, lit(False))
    return daily.filter(
        in_any_range & attendance_was_taken() & col(STUDENT_ID).isNotNull()
    )


def stretches(
    daily: DataFrame,
    terms: Sequence[Row],
    periods: Sequence[Period],
    packed: bool = False,
) -> DataFrame:
    """Aggregate ``DAY_COUNT_COLUMNS`` and the latest ``date_key`` by student, segment and status.

    The default relies on map-side partial aggregation, which is less effective when each task sees
    few rows per student. With ``packed``, rows are bit-packed and aggregated after the shuffle, so
    each row shuffles the same few bytes regardless of the data layout.
    """
    days = filter_attendance_days(daily, terms, periods)
    segment = _segment_index(col("date_key"), terms, periods)
    if packed:
        return _packed_stretches(days, segment)
    return (
        days.withColumn("stretch", segment)
        .groupBy(*SEGMENT_KEYS)
        .agg(*day_counts(), F.max("date_key").alias("date_key"))
    )


def merged_stretches(summed: DataFrame) -> DataFrame:
    """Merge partial ``stretches`` aggregates computed from separate batches of daily rows."""
    sums = [F.sum(name).alias(name) for name in DAY_COUNT_COLUMNS]
    return summed.groupBy(*SEGMENT_KEYS).agg(*sums, F.max("date_key").alias("date_key"))


def add_attendance_to_date(cohort: DataFrame, summed: DataFrame) -> DataFrame:
    """Add ``DAY_COUNT_COLUMNS`` and the latest student status (``standing``) to the cohort.

    ``cohort`` must include term dates. Rows with no term-to-date attendance are dropped. Running
    totals over the ``summed`` segments are computed once per student and term, and each as-of date
    uses the latest totals on or before it, so the work is not repeated for every as-of date.
    """
    term_columns = [column for column in cohort.columns if column != "as_of"]
    # The aggregation, the join, the window and the caller all reuse this partitioning by student.
    student_terms = (
        cohort.repartition(STUDENT_ID)
        .groupBy(*term_columns)
        .agg(collect_list("as_of").alias("as_of_days"))
    )
    day = col("date_key")
    next_day = col("next_day")
    term_window = Window.partitionBy(
        STUDENT_ID, "school_year", "scholar_grade"
    ).orderBy(day)
    cumulative_window = term_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = (
        student_terms.join(summed.repartition(STUDENT_ID), STUDENT_ID)
        .filter(day.between(col("start_date"), col("end_date")))
        .select(
            *student_terms.columns,
            day,
            lead(day).over(term_window).alias("next_day"),
            *(
                F.sum(name).over(cumulative_window).alias(name)
                for name in DAY_COUNT_COLUMNS
            ),
            F.min(latest_status_sort_key()).over(cumulative_window).alias("standing"),
        )
    )
    as_of_dates = F.filter(
        "as_of_days",
        lambda as_of: (day <= as_of) & (next_day.isNull() | (as_of < next_day)),
    )
    return running_totals.select(
        *term_columns,
        explode(as_of_dates).alias("as_of"),
        *DAY_COUNT_COLUMNS,
        "standing",
    )


def _packed_stretches(days: DataFrame, stretch: Column) -> DataFrame:
    """Aggregate segments, packing date, flags and attendance type into one long for the shuffle.

    Rows are partitioned by student and school to reduce skew from placeholder student ids.
    """
    (school_column, *flag_columns), packed_col = STUDENT_STATUS_COLUMNS, col("marks")
    # Each nullable flag uses one bit for false and one for true; null sets neither.
    flag_bits = [col(name) == value for name in flag_columns for value in (False, True)]
    bits = [*flag_bits, *day_count_conditions()]
    packed_value = shiftleft(unix_date("date_key").cast("long"), len(bits))
    packed_value += sum(
        when(bit, 1 << offset).otherwise(0) for offset, bit in enumerate(bits)
    )

    def is_bit_set(offset: int) -> Column:
        return packed_col.bitwiseAND(1 << offset) != 0

    def decode_flag(index: int) -> Column:
        return when(is_bit_set(2 * index), False).when(is_bit_set(2 * index + 1), True)

    count_offsets = enumerate(DAY_COUNT_COLUMNS, start=len(flag_bits))
    counts = [
        count_if(is_bit_set(offset)).alias(name) for offset, name in count_offsets
    ]
    packed_flags = packed_col.bitwiseAND((1 << len(flag_bits)) - 1)
    return (
        days.select(STUDENT_ID, school_column, packed_value.alias("marks"))
        .repartition(STUDENT_ID, school_column)
        .withColumn("date_key", date_from_unix_date(shiftright(packed_col, len(bits))))
        .groupBy(
            STUDENT_ID,
            school_column,
            stretch.alias("stretch"),
            packed_flags.alias("marks"),
        )
        .agg(*counts, F.max("date_key").alias("date_key"))
        .withColumns(
            {name: decode_flag(index) for index, name in enumerate(flag_columns)}
        )
        .select(*SEGMENT_KEYS, *DAY_COUNT_COLUMNS, "date_key")
    )


def _segment_index(
    day: Column, terms: Sequence[Row], periods: Sequence[Period]
) -> Column:
    """Return a date's segment index. Segments split at term boundaries and after as-of dates."""
    years = {period.school_year for period in periods}
    boundaries = {period.as_of for period in periods}
    for term in terms:
        if term.school_year in years:
            boundaries |= {term.start_date - timedelta(days=1), term.end_date}
    cases = [
        when(day <= boundary, index)
        for index, boundary in enumerate(sorted(boundaries))
    ]
    return coalesce(*cases)
