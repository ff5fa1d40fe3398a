"""Incrementally maintained tables. To resume a job, rerun it against the same table."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, max_by, struct

from homeroom.features.table import FEATURE_TABLE_SCHEMA, feature_table
from homeroom.functions.attendance import is_student_day
from homeroom.functions.dates import year_month_key
from homeroom.operators.layout import (
    limit_scan_partition_size,
    limit_shuffle_partition_size,
)
from homeroom.operators.student_days import latest_per_day, build_deduplicated_runs
from homeroom.periods import dates_between, scoring_period
from homeroom.session import COPARTITIONED_JOIN_SETTINGS, configured
from homeroom.sources.layered import LayeredTable
from homeroom.sources.loads import (
    DEFAULT_LOADS,
    compute_load_boundaries,
    pending_loads,
    get_remainder_at_watermark,
)
from homeroom.sources.schemas import STUDENT_ID, STUDENT_DAY_KEY, TABLE_SCHEMAS, to_ddl
from homeroom.sources.storage import Folder, materialize, new_folder, replace_partitions
from homeroom.sources.versioned import VersionedTable
from homeroom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STATUS_HISTORY_COLUMNS = (
    "school_cd",
    "scholar_grade",
    "ell_status",
    "sped_status",
    "frpl_status",
)

CURRENT_FEATURES_SCHEMA = FEATURE_TABLE_SCHEMA | {
    "first_run_date": "date",
    "active": "boolean",
}


def backfill_scoring_features(
    spark: SparkSession,
    data_dir: str,
    first_run_date: date = date(2023, 8, 9),
    last_run_date: date = date(2024, 6, 19),
    step_days: int = 7,
    dates_per_pass: int = 26,
    output: str | None = None,
) -> DataFrame:
    """Backfill scoring features for a range of run dates (default: a school year's Wednesdays).

    Each batch scans the sources once and writes ``dates_per_pass`` dates to ``<output>/history``.
    Completed dates, including empty ones, are recorded in ``<output>/finished`` and never rebuilt.
    """
    warehouse = Warehouse(spark, data_dir)
    output = output or new_folder(spark, "feature-history")
    history_dir = Folder(spark, f"{output}/history")
    checkpoint_dir = Folder(spark, f"{output}/finished")
    history_dir.create()
    completed_dates = {
        day
        for name in checkpoint_dir.names()
        for day in checkpoint_dir.read_text(name).split()
    }
    run_dates = dates_between(first_run_date, last_run_date, step_days)
    pending_dates = [day for day in run_dates if str(day) not in completed_dates]
    log.info("Backfilling %d of %d run dates", len(pending_dates), len(run_dates))
    for start in range(0, len(pending_dates), dates_per_pass):
        batch_dates = pending_dates[start : start + dates_per_pass]
        features = feature_table(
            warehouse, [scoring_period(day) for day in batch_dates]
        )
        with configured(
            spark, COPARTITIONED_JOIN_SETTINGS
        ), limit_shuffle_partition_size(warehouse["daily_status"]):
            replace_partitions(features, history_dir.path, "run_date")
        checkpoint_dir.add_text(
            f"{batch_dates[0]}_{batch_dates[-1]}", "\n".join(map(str, batch_dates))
        )
    return (
        spark.read.schema(to_ddl(FEATURE_TABLE_SCHEMA))
        .parquet(history_dir.path)
        .select(*FEATURE_TABLE_SCHEMA)
    )


def merge_current_features(
    spark: SparkSession,
    data_dir: str,
    run_dates: tuple[date, ...] = (
        date(2023, 12, 13),
        date(2024, 1, 17),
        date(2024, 2, 14),
    ),
    output: str | None = None,
) -> DataFrame:
    """Maintain one current feature row per student, retaining departed students as inactive.

    Each student's entire row comes from the latest run that includes them, regardless of merge
    order. ``active`` is true if that run is also the latest run overall.
    """
    output = output or new_folder(spark, "current-features")
    table = VersionedTable(spark, output, to_ddl(CURRENT_FEATURES_SCHEMA))
    pending_dates = [
        day for day in dict.fromkeys(run_dates) if str(day) not in table.labels()
    ]
    if pending_dates:
        periods = [scoring_period(day) for day in pending_dates]
        features = materialize(feature_table(Warehouse(spark, data_dir), periods))
        for day in pending_dates:
            _merge_run(table, day, features.filter(col("run_date") == day))
    return table.read()


def upsert_student_days(
    spark: SparkSession,
    data_dir: str,
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally upsert attendance into a table with one row per student and day.

    The row with the latest load timestamp is kept, regardless of merge order. Each load writes only
    its own rows to ``<output>/student_days``, however many months its late-arriving rows span. Rows
    missing a student or date go to ``<output>/quarantine``. After an interruption or when new rows
    arrive, a rerun resumes from the watermark of the last completed load.
    """
    output = output or new_folder(spark, "student-days")
    daily_df = Warehouse(spark, data_dir).raw("daily_status")
    table = student_days_table(spark, f"{output}/student_days")
    quarantine = VersionedTable(
        spark, f"{output}/quarantine", to_ddl(TABLE_SCHEMAS["daily_status"])
    )
    valid_df = daily_df.filter(is_student_day())
    invalid_df = daily_df.filter(~is_student_day())
    boundaries = compute_load_boundaries(daily_df, loads)
    if remainder := get_remainder_at_watermark(
        invalid_df, quarantine.read(), quarantine.labels()
    ):
        quarantine.append(*remainder)
    for load in pending_loads(boundaries[-1:], quarantine.labels()):
        quarantine.append(load.label, invalid_df.filter(load.holds()))
    _merge_rows_at_watermark(table, valid_df)
    with limit_scan_partition_size(spark):
        for load in pending_loads(boundaries, table.labels()):
            table.add(load.label, valid_df.filter(load.holds()))
    return table.read()


def student_days_table(spark: SparkSession, path: str) -> LayeredTable:
    """Open the target table for daily loads, which is deduplicated by student and day."""
    deduplicate = partial(latest_per_day, dealt_by_day=True)
    month_key = year_month_key(col("date_key"))
    return LayeredTable(
        spark, path, to_ddl(TABLE_SCHEMAS["daily_status"]), deduplicate, month_key
    )


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse daily rows into an SCD Type 2 history of school, grade and support flags.

    An interval ends only when a value changes, regardless of gaps in the daily rows. It is valid
    until the next interval starts, so any day after a student's first falls in exactly one interval.
    """
    runs = build_deduplicated_runs(
        Warehouse(spark, data_dir).raw("daily_status"), STATUS_HISTORY_COLUMNS
    )
    student_window = Window.partitionBy(STUDENT_ID).orderBy("first_day")
    status = struct(*STATUS_HISTORY_COLUMNS)
    cumulative_window = student_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals_df = (
        runs.withColumn("changed", ~status.eqNullSafe(lag(status).over(student_window)))
        .withColumn("spell", count_if("changed").over(cumulative_window))
        .groupBy(STUDENT_ID, "spell", *STATUS_HISTORY_COLUMNS)
        .agg(
            F.min("first_day").alias("valid_from"),
            F.max("last_day").alias("last_seen"),
            F.sum("day_count").alias("listed_days"),
        )
    )
    valid_to = lead("valid_from").over(Window.partitionBy(STUDENT_ID).orderBy("spell"))
    return intervals_df.withColumn("valid_to", valid_to).select(
        STUDENT_ID,
        "valid_from",
        "valid_to",
        "last_seen",
        "listed_days",
        *STATUS_HISTORY_COLUMNS,
    )


def _merge_rows_at_watermark(table: LayeredTable, daily_df: DataFrame) -> None:
    """Reprocess rows at the current watermark, upserting any that are new or supersede stored rows."""
    if remainder := get_remainder_at_watermark(
        daily_df, daily_df.limit(0), table.labels()
    ):
        label, incoming_df = remainder
        existing_df = materialize(table.lookup(incoming_df.select(*STUDENT_DAY_KEY)))
        updates_df = materialize(
            latest_per_day(existing_df.unionByName(incoming_df)).exceptAll(existing_df)
        )
        if not updates_df.isEmpty():
            table.add(label, updates_df)


def _merge_run(table: VersionedTable, run_date: date, features: DataFrame) -> None:
    # Use the commit labels, since runs with no students leave no rows in the table.
    latest_run_date = max([run_date, *map(date.fromisoformat, table.labels())])
    incoming_df = features.withColumn("first_run_date", col("run_date"))
    merged_df = (
        table.read()
        .drop("active")
        .unionByName(incoming_df)
        .groupBy(STUDENT_ID)
        .agg(
            max_by(struct(*FEATURE_TABLE_SCHEMA), "run_date").alias("latest"),
            F.min("first_run_date").alias("first_run_date"),
        )
        .select(
            "latest.*",
            "first_run_date",
            (col("latest.run_date") == latest_run_date).alias("active"),
        )
    )
    table.replace(str(run_date), merged_df)
