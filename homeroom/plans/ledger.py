"""Monthly enrollment ledger for each school."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    count_if,
    desc,
    exists,
    get,
    inline,
    lead,
    lit,
    struct,
    trunc,
    when,
)

from homeroom.functions.attendance import PRESENT, TARDY, has_status, is_student_day
from homeroom.operators.layout import (
    limit_scan_partition_size,
    limit_shuffle_partition_size,
)
from homeroom.operators.picks import first_row
from homeroom.sources.schemas import STUDENT_ID
from homeroom.sources.storage import materialize
from homeroom.sources.warehouse import Warehouse

MOVEMENTS = ("entered", "moved_in", "moved_out", "withdrawn", "unexplained")


def enrollment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each school's head count forward by month and reconcile departures with withdrawals.

    Each month, a student with a profile is assigned to the last school they attended that month.
    Each month is compared with the previous month that has any attendance, so summer is skipped.
    A student who no longer appears at any school counts as ``withdrawn`` if a withdrawal record is
    dated in or between those two months, and as ``unexplained`` otherwise.
    """
    warehouse = Warehouse(spark, data_dir)
    with limit_scan_partition_size(spark), limit_shuffle_partition_size(
        warehouse["daily_status"]
    ):
        return materialize(_build_ledger(warehouse))


def _build_ledger(warehouse: Warehouse) -> DataFrame:
    assignments = materialize(_monthly_schools(warehouse))
    months = sorted(
        month for (month,) in assignments.select("month_start").distinct().collect()
    )
    month_array = lit(months).cast("array<date>")
    month = col("month_start")
    month_position = col("number")
    school = col("school_name")
    next_month = get(month_array, month_position)
    student_window = Window.partitionBy(STUDENT_ID).orderBy(month_position)

    def get_school_at_offset(offset: int) -> Column:
        is_adjacent = (
            lead(month_position, offset).over(student_window) == month_position + offset
        )
        return when(is_adjacent, lead(school, offset).over(student_window))

    exit_months = collect_set(trunc("last_sa_day", "month")).alias("exit_months")
    prev_school = col("before")
    next_school = col("after")
    has_withdrawal = exists(
        "exit_months", lambda exit_month: exit_month.between(month, next_month)
    )
    exit_type = when(has_withdrawal, "withdrawn").otherwise("unexplained")
    arrival = when(prev_school.isNull(), "entered").when(
        prev_school != school, "moved_in"
    )
    departure = when(next_school.isNull(), exit_type).when(
        next_school != school, "moved_out"
    )
    entries = array(
        _ledger_entry(month, "closing", arrival),
        _ledger_entry(next_month, "opening", departure),
    )
    return (
        assignments.withColumn("number", array_position(month_array, month).cast("int"))
        .withColumns(
            {"before": get_school_at_offset(-1), "after": get_school_at_offset(1)}
        )
        .join(
            warehouse["withdrawals"].groupBy(STUDENT_ID).agg(exit_months),
            STUDENT_ID,
            "left",
        )
        .select(school, inline(entries))
        .filter(month.isNotNull())
        .groupBy(month, school)
        .agg(
            count_if(col("balance") == "opening").alias("opening"),
            *(count_if(col("movement") == name).alias(name) for name in MOVEMENTS),
            count_if(col("balance") == "closing").alias("closing"),
        )
    )


def _monthly_schools(warehouse: Warehouse) -> DataFrame:
    """Return the last school attended each month by each student with a profile.

    Ties on the last day are broken by ascending school name.
    """
    attended = (
        is_student_day() & has_status(PRESENT, TARDY) & col("school_name").isNotNull()
    )
    last_attendance = (
        warehouse["daily_status"]
        .filter(attended)
        .groupBy(
            STUDENT_ID, trunc("date_key", "month").alias("month_start"), "school_name"
        )
        .agg(F.max("date_key").alias("last_day"))
        .join(
            warehouse["scholar_profile"].select(STUDENT_ID).distinct(),
            STUDENT_ID,
            "left_semi",
        )
    )
    latest_first = [desc("last_day"), "school_name"]
    return first_row(last_attendance, [STUDENT_ID, "month_start"], latest_first).drop(
        "last_day"
    )


def _ledger_entry(month: Column, balance: str, movement: Column) -> Column:
    return struct(
        month.alias("month_start"),
        lit(balance).alias("balance"),
        movement.alias("movement"),
    )
