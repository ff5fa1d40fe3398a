"""Daily head counts per school, updated incrementally from the attendance feed and its corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, try_divide

from homeroom.functions.dates import year_month_key
from homeroom.functions.day_sets import DAYS_PER_WEEK, mask_contains_day
from homeroom.operators.student_days import (
    WEEKDAYS,
    each_day,
    build_school_status_masks,
    merged_school_claims,
    build_school_candidates,
)
from homeroom.sources.layered import LayeredTable
from homeroom.sources.loads import DEFAULT_LOADS
from homeroom.sources.schemas import (
    STUDENT_ID,
    STUDENT_DAY_KEY,
    STUDENT_WEEK_KEY,
    to_ddl,
)
from homeroom.sources.storage import ScratchFolder, new_folder
from homeroom.sources.warehouse import Warehouse
from homeroom.streaming.feeds import for_each_batch, replay

HEAD_COUNT_COLUMNS = (*STUDENT_DAY_KEY, "school_name", "attendance_status", "loaded_at")
WEEKLY_STATUS_SCHEMA = {
    STUDENT_ID: "bigint",
    "week_start": "date",
    "unmarked_status": "string",
    "school_name": "string",
    **dict.fromkeys(WEEKDAYS, "bigint"),
}
HEAD_COUNT_METRICS = ("listed", "present", "tardy", "absent")
HEAD_COUNTS_SCHEMA = {
    "school_name": "string",
    "date_key": "date",
    **dict.fromkeys(HEAD_COUNT_METRICS, "bigint"),
}


def stream_school_daily_attendance(
    spark: SparkSession,
    data_dir: str,
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Maintain each school's daily head counts. Corrections supersede the original rows."""
    feeds = {"daily_status": HEAD_COUNT_COLUMNS}
    folder = output or new_folder(spark, "head-counts")
    return replay(Warehouse(spark, data_dir), feeds, update_head_counts, folder, loads)


def update_head_counts(daily: DataFrame, folder: str) -> DataFrame:
    """Recount the student-weeks affected by each batch and retract their previous counts.

    Each batch's candidate status records are stored as a separate layer, so a correction that
    arrives months late needs only a lookup in its month partition rather than a rewrite.
    """
    spark = daily.sparkSession
    month = year_month_key(col("week_start"))
    candidates_table = LayeredTable(
        spark,
        f"{folder}/claims",
        to_ddl(WEEKLY_STATUS_SCHEMA),
        merged_school_claims,
        month,
    )
    counts_table = LayeredTable(
        spark,
        f"{folder}/head_counts",
        to_ddl(HEAD_COUNTS_SCHEMA),
        _sum_head_count_deltas,
    )

    def process_batch(label: str, batch_df: DataFrame) -> None:
        with ScratchFolder(spark, "claims") as scratch:
            incoming_df = scratch.table(build_school_candidates(batch_df))
            existing_df = scratch.table(
                candidates_table.lookup(
                    incoming_df.select(*STUDENT_WEEK_KEY), before=label
                )
            )
            candidates_table.add(label, incoming_df, settled=True)
            updated_counts = _compute_head_counts(
                existing_df.unionByName(incoming_df), 1
            )
            counts_table.add(
                label, updated_counts.union(_compute_head_counts(existing_df, -1))
            )

    for_each_batch(daily.select(*HEAD_COUNT_COLUMNS), folder, process_batch)
    attended = col("present") + col("tardy")
    rate = try_divide(attended, attended + col("absent"))
    return counts_table.read().withColumn("attendance_rate", rate)


def _compute_head_counts(candidates: DataFrame, sign: int) -> DataFrame:
    """Compute ``HEAD_COUNT_METRICS`` per school and day, multiplied by ``sign``.

    ``candidates`` must contain all candidate records for the student-weeks being counted.
    """
    weekly_masks = build_school_status_masks(candidates).withColumnRenamed(
        "days", "listed"
    )
    week_start = col("week_start")
    day = col("date_key")
    # Most of a school's students share the same weekly masks, so aggregate before exploding to days.
    mask_counts = weekly_masks.groupBy(
        "school_name", week_start, *HEAD_COUNT_METRICS
    ).count()
    indicators = {
        name: mask_contains_day(week_start, col(name), day).cast("int")
        for name in HEAD_COUNT_METRICS
    }
    aggregations = (
        F.sum(sign * indicator * col("count")).alias(name)
        for name, indicator in indicators.items()
    )
    exploded_df = each_day(mask_counts, "week_start", "listed", DAYS_PER_WEEK)
    return exploded_df.groupBy("school_name", day).agg(*aggregations)


def _sum_head_count_deltas(changes: DataFrame) -> DataFrame:
    """Sum counts and deltas per school and day, dropping rows where every metric nets to zero."""
    totals = changes.groupBy("school_name", "date_key").agg(
        *(F.sum(name).alias(name) for name in HEAD_COUNT_METRICS)
    )
    return totals.filter(greatest(*map(F.abs, HEAD_COUNT_METRICS)) > 0)
