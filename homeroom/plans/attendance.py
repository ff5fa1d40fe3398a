"""Attendance indicators of attrition risk, computed directly from the daily rows.

A *marked* day is one whose latest status is present, tardy or absent. Both excused and unexcused
absences are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc_nulls_last,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    last,
    lit,
    sequence,
    trunc,
    unix_date,
    when,
)

from homeroom.features.lookups import (
    disciplinary_action_counts,
    select_disciplinary_actions,
)
from homeroom.functions import day_sets
from homeroom.functions.attendance import PRESENT, TARDY, has_status, is_student_day
from homeroom.functions.basics import share
from homeroom.functions.dates import year_start
from homeroom.operators.joins import prefilter_facts
from homeroom.operators.scopes import aggregate_by_scope
from homeroom.operators.student_days import (
    each_day,
    build_school_status_masks,
    build_weekly_status_masks,
    build_monthly_day_masks,
    build_school_candidates,
    build_deduplicated_runs,
)
from homeroom.sources.schemas import STUDENT_ID
from homeroom.sources.storage import materialize
from homeroom.sources.warehouse import Warehouse

# HyperLogLog precision: 2**14 registers give distinct counts a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def chronic_absence_by_school(
    spark: SparkSession, data_dir: str, min_days: int = 10, chronic_percent: int = 10
) -> DataFrame:
    """Compute the share of chronically absent students per school and school year.

    A student is chronically absent if they missed at least ``chronic_percent`` percent of their
    marked days. They count at every school where they have at least ``min_days`` marked days in
    that year.
    """
    weekly = build_school_status_masks(
        build_school_candidates(Warehouse(spark, data_dir)["daily_status"])
    )
    marked = weekly.filter(col("school_name").isNotNull()).withColumn(
        "days", _marked_days_bitmask()
    )
    day = col("date_key")
    is_absence = day_sets.mask_contains_day(col("week_start"), col("absent"), day)
    per_student = (
        each_day(marked, "week_start", "days", day_sets.DAYS_PER_WEEK)
        .groupBy(STUDENT_ID, year_start(day).alias("year_start"), "school_name")
        .agg(count("*").alias("marked"), count_if(is_absence).alias("missed"))
        .filter(col("marked") >= min_days)
    )
    chronic_count = count_if(100 * col("missed") >= chronic_percent * col("marked"))
    return per_student.groupBy("year_start", "school_name").agg(
        count("*").alias("students"),
        chronic_count.alias("chronic_students"),
        (chronic_count / count("*")).alias("chronic_share"),
    )


def absence_streaks(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Find streaks of at least ``min_days`` absences, a risk signal that yearly rates hide.

    Only an attended day or a new school year ends a streak; unmarked days are ignored.
    """
    weekly = build_weekly_status_masks(Warehouse(spark, data_dir)["daily_status"])
    attended_mask = col("present").bitwiseOR(col("tardy"))
    day = col("date_key")
    window = Window.partitionBy(STUDENT_ID).orderBy("week_start")
    running_total = F.sum(bit_count(attended_mask)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    absence_weeks = weekly.withColumn("attended_so_far", running_total).filter(
        col("absent") != 0
    )

    # Gaps and islands: all absences in a streak have the same number of preceding attended days.
    remaining_mask = bitwise_not(day_sets.days_before_mask(col("week_start"), day))
    attended_before = col("attended_so_far") - bit_count(
        attended_mask.bitwiseAND(remaining_mask)
    )
    return (
        each_day(absence_weeks, "week_start", "absent", day_sets.DAYS_PER_WEEK)
        .groupBy(
            STUDENT_ID,
            year_start(day).alias("year_start"),
            attended_before.alias("run"),
        )
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            count("*").alias("absent_days"),
        )
        .filter(col("absent_days") >= min_days)
        .drop("year_start", "run")
    )


def rolling_attendance_rates(
    spark: SparkSession, data_dir: str, weeks: int = 4
) -> DataFrame:
    """Compute absence and tardy rates per student and week over a rolling window of ``weeks``."""
    weekly_counts = build_weekly_status_masks(
        Warehouse(spark, data_dir)["daily_status"]
    ).select(
        STUDENT_ID,
        "week_start",
        bit_count(_marked_days_bitmask()).alias("marked"),
        bit_count("absent").alias("absent"),
        bit_count("tardy").alias("tardy"),
    )
    window = Window.partitionBy(STUDENT_ID).orderBy(unix_date("week_start"))
    rolling_window = window.rangeBetween(
        -day_sets.DAYS_PER_WEEK * (weeks - 1), Window.currentRow
    )
    totals = {
        f"{kind}_days": F.sum(kind).over(rolling_window)
        for kind in ("marked", "absent", "tardy")
    }
    marked, absent, tardy = map(col, totals)
    return (
        weekly_counts.withColumns(totals)
        .filter(col("marked") > 0)
        .select(
            STUDENT_ID,
            "week_start",
            *totals,
            share(absent, marked).alias("absence_rate"),
            share(tardy, marked - absent).alias("tardy_rate"),
        )
    )


def absence_around_suspensions(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Count a student's marked and absent days within ``days`` before and after each suspension.

    The suspension date is excluded from both periods.
    """
    warehouse = Warehouse(spark, data_dir)
    keys = [STUDENT_ID, "incident_dt"]
    suspensions = (
        select_disciplinary_actions(warehouse["incidents"])
        .filter("suspended")
        .select(*keys)
        .distinct()
    )
    suspensions = materialize(suspensions)
    weekly = build_weekly_status_masks(
        prefilter_facts(warehouse["daily_status"], suspensions)
    )

    def shift_date(offset: int) -> Column:
        return date_add("incident_dt", offset)

    week_starts = sequence(
        trunc(shift_date(-days), "week"), shift_date(days), expr("INTERVAL 7 DAYS")
    )
    counts = []
    for period, start, end in (("before", -days, -1), ("after", 1, days)):
        period_mask = day_sets.days_between(
            col("week_start"), shift_date(start), shift_date(end)
        )
        for kind, mask in (
            ("marked", _marked_days_bitmask()),
            ("absent", col("absent")),
        ):
            day_count = bit_count(coalesce(mask, lit(0)).bitwiseAND(period_mask))
            counts.append(F.sum(day_count).alias(f"{kind}_{period}"))
    suspension_weeks = suspensions.withColumn("week_start", explode(week_starts))
    return (
        suspension_weeks.join(weekly, [STUDENT_ID, "week_start"], "left")
        .groupBy(*keys)
        .agg(*counts)
    )


def school_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers between network schools within a school year, which attrition excludes."""
    warehouse = Warehouse(spark, data_dir)
    school_rows = warehouse["daily_status"].filter(col("school_name").isNotNull())
    school_rows = school_rows.withColumn("year_start", year_start(col("date_key")))
    window = Window.partitionBy(STUDENT_ID, "year_start").orderBy("first_day")
    flow_keys = ["year_start", "from_school", "to_school"]
    return (
        build_deduplicated_runs(school_rows, ["year_start", "school_name"])
        .withColumnRenamed("school_name", "to_school")
        .withColumn("from_school", lag("to_school").over(window))
        .filter(col("from_school") != col("to_school"))
        .groupBy(STUDENT_ID, *flow_keys)
        .count()
        .join(warehouse["scholar_profile"].select(STUDENT_ID).distinct(), STUDENT_ID)
        .groupBy(*flow_keys)
        .agg(F.sum("count").alias("moves"), count("*").alias("students"))
    )


def incidents_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly reprimands and suspensions by the student's school as of the incident date."""
    warehouse = Warehouse(spark, data_dir)
    per_day = select_disciplinary_actions(warehouse["incidents"]).groupBy(
        STUDENT_ID, "incident_dt"
    )
    incidents = materialize(per_day.agg(*disciplinary_action_counts()))
    suspended_id = when(col("total_sus") > 0, col(STUDENT_ID))
    return (
        _with_school_as_of_incident(incidents, warehouse["daily_status"])
        .groupBy("school_name", trunc("incident_dt", "month").alias("month_start"))
        .agg(
            F.sum("total_rep").alias("reprimands"),
            F.sum("total_sus").alias("suspensions"),
            count_distinct(suspended_id).alias("suspended_students"),
        )
    )


def approx_students_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct students in attendance per school and month, with subtotals.

    Tasks shuffle one small HyperLogLog sketch per school and month instead of student ids. Totals
    are unions of those sketches, so they count students who transfer only once.
    """
    attended = Warehouse(spark, data_dir)["daily_status"].filter(
        is_student_day() & has_status(PRESENT, TARDY) & col("school_name").isNotNull()
    )
    month_start = trunc("date_key", "month").alias("month_start")
    sketches = attended.groupBy("school_name", month_start).agg(
        count("*").alias("rows"),
        hll_sketch_agg(STUDENT_ID, SKETCH_PRECISION).alias("sketch"),
    )
    scopes = {
        "school_month": ["school_name", "month_start"],
        "school": ["school_name"],
        "month": ["month_start"],
        "network": [],
    }
    return aggregate_by_scope(
        sketches,
        scopes,
        F.sum("rows").alias("attended_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_students"),
    ).select("scope", "school_name", "month_start", "attended_rows", "approx_students")


def _marked_days_bitmask() -> Column:
    return col("present").bitwiseOR(col("tardy")).bitwiseOR(col("absent"))


def _with_school_as_of_incident(incidents: DataFrame, daily: DataFrame) -> DataFrame:
    """Add the ``school_name`` of the student's last daily row on or before ``incident_dt``.

    For each month at a school, the only candidates for this as-of join are the last listed day
    and the last one on or before each incident. These rows are unioned with the incidents and
    sorted by date, and the school is forward-filled.
    """
    month = col("month")
    days = col("days")
    incident_date = col("incident_dt")
    monthly = build_monthly_day_masks(
        daily.filter(col("school_name").isNotNull()), ["school_name"]
    )
    incident_keys = incidents.select(
        STUDENT_ID, incident_date, trunc(incident_date, "month").alias("month")
    )
    as_of_mask = days.bitwiseAND(
        day_sets.days_before_mask(month, date_add(incident_date, 1))
    )
    candidates = array(
        day_sets.last_day(month, days), day_sets.last_day(month, as_of_mask)
    )
    school_rows = (
        monthly.join(incident_keys, [STUDENT_ID, "month"], "left")
        .select(
            STUDENT_ID, "school_name", explode(array_distinct(candidates)).alias("day")
        )
        .filter(col("day").isNotNull())
    )
    timeline = school_rows.unionByName(
        incidents.withColumn("day", incident_date), allowMissingColumns=True
    )
    # Within a day, schools sort descending and the incident last, so the smallest name wins ties.
    window = Window.partitionBy(STUDENT_ID).orderBy(
        "day", desc_nulls_last("school_name")
    )
    fill_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_school = last("school_name", ignorenulls=True).over(fill_window)
    return timeline.withColumn("school_name", last_school).filter(
        incident_date.isNotNull()
    )
