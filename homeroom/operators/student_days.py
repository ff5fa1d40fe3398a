"""Deduplicate daily rows, including corrections, to one record per student and day.

The most recently loaded row is kept. Ties are broken by the smallest values, with nulls last.
Every step either pre-aggregates before the shuffle or partitions by day, so a hot key, such as a
placeholder id for unidentified students, does not overload any task.

Where full rows are not needed, sorting every daily row is avoided. Rows with the same values in
the columns of interest are first aggregated into one *candidate* per student and week, with a
priority for each day. Most weeks have a single candidate. When a correction creates a second one,
each day is assigned to the candidate with the higher priority:

    school   mon    tue    wed          assigned days
    North    18:00  18:00  18:00   ->   mon, wed
    South    -      21:30  -       ->   tue
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    bit_or,
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    shiftleft,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from homeroom.functions import day_sets
from homeroom.functions.attendance import (
    ABSENT,
    PRESENT,
    TARDY,
    has_status,
    is_student_day,
)
from homeroom.operators.layout import repartition_by_day
from homeroom.operators.picks import first_row
from homeroom.sources.schemas import STUDENT_ID, STUDENT_DAY_KEY, STUDENT_WEEK_KEY

# Columns that break ties, in this order, between a student-day's rows with the same load time.
TIE_BREAKERS = (
    "attendance_status",
    "school_cd",
    "excused",
    "scholar_grade",
    "school_yr",
    "ell_status",
    "sped_status",
    "frpl_status",
)

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# Statuses that count as a marked day, in descending code point order, and their bitmask columns.
STATUS_LABELS = {TARDY: "tardy", PRESENT: "present", ABSENT: "absent"}
STATUS_RANKS = 2 * len(STATUS_LABELS) + 1

SCHOOL_CANDIDATE_COLUMNS = ("unmarked_status", "school_name")


def latest_per_day(daily: DataFrame, dealt_by_day: bool = False) -> DataFrame:
    """Return the latest full row for each student and day, keeping the source column names.

    Set ``dealt_by_day`` to repartition by day first. This shuffles far less data when there are
    few duplicates and all columns are needed.
    """
    order = [desc("loaded_at"), *map(asc_nulls_last, TIE_BREAKERS)]
    # Sorting is fastest when the leading sort key is nearly unique.
    sort_key = shiftleft(STUDENT_ID, 16).bitwiseXOR(unix_date("date_key"))
    rows = daily.filter(is_student_day())
    keys = ["sort_key", *STUDENT_DAY_KEY]
    if not dealt_by_day:
        return first_row(rows.withColumn("sort_key", sort_key), keys, order).drop(
            "sort_key"
        )
    latest = first_row(
        repartition_by_day(rows).withColumn("sort_key", sort_key),
        [*keys, "slice"],
        order,
    )
    # Re-cluster similar rows so that they compress well in the next write or shuffle.
    batch_hash = shiftleft(F.hash("date_key", "loaded_at").cast("long"), 32)
    cluster_key = batch_hash + pmod(xxhash64(*TIE_BREAKERS), lit(1 << 32))
    return latest.select(*daily.columns).sortWithinPartitions(cluster_key)


def build_monthly_day_masks(
    daily: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Build a ``days`` bitmask of the days with any row, per student, ``month`` and ``keys``.

    Each entry in ``conditions`` adds a bitmask column of the days with a matching row.
    """
    day_bit = day_sets.single_day_mask(col("month"), col("date_key"))
    masks = (
        bit_or(when(cond, day_bit).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    )
    return (
        daily.filter(is_student_day())
        .withColumn("month", trunc("date_key", "month"))
        .groupBy(STUDENT_ID, "month", *keys)
        .agg(bit_or(day_bit).alias("days"), *masks)
    )


def each_day(
    rows: DataFrame, start: str, days: str, length: int = day_sets.MAX_DAYS_PER_MONTH
) -> DataFrame:
    """Explode the ``days`` bitmask into one row per set bit, adding its date as ``date_key``."""
    return (
        rows.withColumn("offset", explode(sequence(lit(0), lit(length - 1))))
        .filter(getbit(days, col("offset")) == 1)
        .withColumn("date_key", date_add(start, "offset"))
        .drop("offset")
    )


def build_weekly_candidates(
    daily: DataFrame, columns: Sequence[str], priority: Column
) -> DataFrame:
    """Compute the maximum ``priority`` on each of ``WEEKDAYS``, per student, week and ``columns``.

    A single hash aggregate deduplicates all seven days for rows with equal values in ``columns``.
    """
    week_start = trunc("date_key", "week")
    rows = daily.filter(is_student_day()).select(
        STUDENT_ID,
        *columns,
        week_start.alias("week_start"),
        datediff("date_key", week_start).alias("offset"),
        priority.alias("strength"),
    )
    max_priorities = (
        F.max(when(col("offset") == offset, col("strength"))).alias(weekday)
        for offset, weekday in enumerate(WEEKDAYS)
    )
    return rows.groupBy(*STUDENT_WEEK_KEY, *columns).agg(*max_priorities)


def resolve_candidates(claims: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each day to its highest-priority candidate, breaking ties by ``columns``.

    ``claims`` is the output of ``build_weekly_candidates``. Adds two bitmasks: ``days`` for the
    days assigned to the candidate, and ``listed_days`` for all the student's days in that week.
    """
    window = Window.partitionBy(*STUDENT_WEEK_KEY).orderBy(
        *map(asc_nulls_last, columns)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    with_max_priorities = claims.select(
        "*",
        *(F.max(day).over(full_window).alias(f"{day}_top") for day in WEEKDAYS),
        *(
            F.max(day).over(preceding_window).alias(f"{day}_preferred")
            for day in WEEKDAYS
        ),
    )
    is_assigned = (
        (col(day) == col(f"{day}_top")) & ~col(day).eqNullSafe(col(f"{day}_preferred"))
        for day in WEEKDAYS
    )
    is_listed = (col(f"{day}_top").isNotNull() for day in WEEKDAYS)
    return with_max_priorities.select(
        *claims.columns,
        day_sets.day_mask_from_conditions(is_assigned).alias("days"),
        day_sets.day_mask_from_conditions(is_listed).alias("listed_days"),
    )


def status_priority() -> Column:
    """Encode load time and attendance status as one integer that is highest for the row to keep.

    The last digit in base ``STATUS_RANKS`` decreases as the status increases in code point order.
    It is odd for ``STATUS_LABELS``, and even for statuses that sort before, between or after them.
    """
    status = col("attendance_status")
    rank_cases = []
    for position, code in enumerate(STATUS_LABELS):
        rank_cases += [
            when(status > code, 2 * position),
            when(status == code, 2 * position + 1),
        ]
    status_rank = coalesce(*rank_cases, when(status.isNull(), 0), lit(STATUS_RANKS - 1))
    # Subtraction ignores the session time zone, whose DST gap would reorder the timestamps.
    since_epoch = col("loaded_at") - lit("1970-01-01").cast("timestamp_ntz")
    microseconds = (since_epoch.cast("decimal(18,6)") * 1_000_000).cast("long")
    return microseconds * STATUS_RANKS + status_rank


def status_day_masks() -> dict[str, Column]:
    """Decode weekday ``status_priority`` values into ``absent``, ``present`` and ``tardy`` masks."""
    ranks = [pmod(weekday, lit(STATUS_RANKS)) for weekday in WEEKDAYS]
    return {
        name: day_sets.day_mask_from_conditions(
            rank == 2 * position + 1 for rank in ranks
        )
        for position, name in enumerate(STATUS_LABELS.values())
    }


def build_weekly_status_masks(daily: DataFrame) -> DataFrame:
    """Build the ``status_day_masks`` for each student and ``week_start``."""
    return (
        build_weekly_candidates(daily, [], status_priority())
        .withColumns(status_day_masks())
        .drop(*WEEKDAYS)
    )


def build_school_candidates(daily: DataFrame) -> DataFrame:
    """Build weekly candidates per student and school. Ties are broken by status, then school."""
    # Statuses outside STATUS_LABELS can share a priority, so keep their text as a tie-breaker.
    unmarked_status = when(~has_status(*STATUS_LABELS), col("attendance_status"))
    rows = daily.withColumn("unmarked_status", unmarked_status)
    return build_weekly_candidates(rows, SCHOOL_CANDIDATE_COLUMNS, status_priority())


def merged_school_claims(claims: DataFrame) -> DataFrame:
    """Merge batches of ``build_school_candidates`` output, keeping each day's maximum priority."""
    max_priorities = (F.max(weekday).alias(weekday) for weekday in WEEKDAYS)
    return claims.groupBy(*STUDENT_WEEK_KEY, *SCHOOL_CANDIDATE_COLUMNS).agg(
        *max_priorities
    )


def build_school_status_masks(claims: DataFrame) -> DataFrame:
    """Resolve school candidates into their assigned ``days`` and those days' status bitmasks."""
    masks = {
        name: mask.bitwiseAND(col("days")) for name, mask in status_day_masks().items()
    }
    return (
        resolve_candidates(claims, SCHOOL_CANDIDATE_COLUMNS)
        .withColumns(masks)
        .drop(*WEEKDAYS)
    )


def build_deduplicated_runs(daily: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate each student's days and collapse them into runs with equal ``columns``.

    Each run has a ``first_day``, ``last_day`` and ``day_count``, and runs never overlap. A week
    with no changes produces one run and any other week produces one run per day, so adjacent runs
    can have equal values.
    """
    start = col("week_start")
    days = col("days")
    run = col("run")
    day_masks = array(
        *(days.bitwiseAND(1 << offset) for offset in range(day_sets.DAYS_PER_WEEK))
    )
    run_masks = when(days == col("listed_days"), array(days)).otherwise(day_masks)
    return (
        resolve_candidates(
            build_weekly_candidates(daily, columns, col("loaded_at")), columns
        )
        .withColumn("run", explode(run_masks))
        .filter(run != 0)
        .select(
            STUDENT_ID,
            *columns,
            day_sets.first_day(start, run).alias("first_day"),
            day_sets.last_day(start, run).alias("last_day"),
            bit_count(run).alias("day_count"),
        )
    )
