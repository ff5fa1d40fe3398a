"""Streaming alerts on unexcused absences, raised once per student, school year and threshold."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from homeroom.functions.attendance import is_student_day, is_unexcused_absence
from homeroom.functions.dates import school_start_year
from homeroom.operators.picks import top_n_per_group
from homeroom.periods import STANDARD_YEARS
from homeroom.sources.loads import DEFAULT_LOADS
from homeroom.sources.schemas import (
    STUDENT_ID,
    STUDENT_DAY_KEY,
    STUDENT_YEAR_KEY,
    to_ddl,
)
from homeroom.sources.storage import materialize, new_folder
from homeroom.sources.versioned import VersionedTable
from homeroom.sources.warehouse import Warehouse
from homeroom.streaming.feeds import for_each_batch, replay

# Staff are alerted when a student's unexcused absences in a school year reach these day counts.
ALERT_THRESHOLDS = (5, 10, 20)

FIRST_ABSENCES_SCHEMA = {
    "school_year": "string",
    STUDENT_ID: "bigint",
    "date_key": "date",
    "loaded_at": "timestamp_ntz",
    "number": "int",
}
ALERTS_SCHEMA = {
    "school_year": "string",
    STUDENT_ID: "bigint",
    "threshold": "int",
    "raised_at": "timestamp_ntz",
}


def stream_absence_alerts(
    spark: SparkSession,
    data_dir: str,
    school_years: tuple[str, ...] = STANDARD_YEARS,
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Alert staff once when a student's unexcused absences in a year reach 5, 10 and 20 days."""
    columns = [
        *STUDENT_DAY_KEY,
        "school_year",
        "attendance_status",
        "excused",
        "loaded_at",
    ]
    update_fn = partial(update_absence_alerts, school_years=school_years)
    folder = output or new_folder(spark, "absence-alerts")
    return replay(
        Warehouse(spark, data_dir), {"daily_status": columns}, update_fn, folder, loads
    )


def update_absence_alerts(
    daily: DataFrame, folder: str, school_years: Sequence[str] = STANDARD_YEARS
) -> DataFrame:
    """Append an alert for each newly reached threshold, with the triggering load's timestamp.

    Loads must arrive in ``loaded_at`` order. Later corrections do not retract alerts. Absences
    beyond the highest threshold cannot trigger further alerts, so they are not stored.
    """
    spark = daily.sparkSession
    year = school_start_year(col("school_year"))
    absences = VersionedTable(
        spark, f"{folder}/first_absences", to_ddl(FIRST_ABSENCES_SCHEMA), year
    )
    alerts = VersionedTable(spark, f"{folder}/alerts", to_ddl(ALERTS_SCHEMA), year)

    def rank_absence_days(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        grouped = (
            existing_df.drop("number")
            .unionByName(batch_df)
            .groupBy(*STUDENT_YEAR_KEY, "date_key")
        )
        absence_days = grouped.agg(F.min("loaded_at").alias("loaded_at"))
        order_by = ["loaded_at", "date_key"]
        return top_n_per_group(
            absence_days, STUDENT_YEAR_KEY, order_by, max(ALERT_THRESHOLDS), "number"
        )

    def process_batch(label: str, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        absences.merge(label, batch_df, rank_absence_days)
        threshold_absences = absences.read(near=batch_df).filter(
            col("number").isin(*ALERT_THRESHOLDS)
        )
        candidate_alerts = threshold_absences.select(
            *STUDENT_YEAR_KEY, "number", "loaded_at"
        ).toDF(*ALERTS_SCHEMA)
        existing_alerts = alerts.read(near=batch_df)
        alerts.append(
            label,
            candidate_alerts.join(
                existing_alerts, [*STUDENT_YEAR_KEY, "threshold"], "left_anti"
            ),
        )

    is_eligible = (
        is_student_day()
        & is_unexcused_absence()
        & col("school_year").isin(*school_years)
    )
    absence_stream = daily.filter(is_eligible).select(
        *STUDENT_YEAR_KEY, "date_key", "loaded_at"
    )
    for_each_batch(absence_stream, folder, process_batch)
    return alerts.read()
