"""Streaming jobs for sliding-window incident counts and absences that follow a suspension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    date_add,
    date_sub,
    explode,
    getbit,
    lit,
    sequence,
    to_date,
)

from homeroom.features.lookups import (
    disciplinary_action_counts,
    select_disciplinary_actions,
)
from homeroom.functions.attendance import is_student_day, is_unexcused_absence
from homeroom.functions.dates import year_start
from homeroom.functions.day_sets import single_day_mask
from homeroom.sources.layered import KeyedTable
from homeroom.sources.loads import DEFAULT_LOADS
from homeroom.sources.schemas import STUDENT_ID, STUDENT_DAY_KEY, to_ddl
from homeroom.sources.storage import materialize, new_folder
from homeroom.sources.versioned import VersionedTable
from homeroom.sources.warehouse import Warehouse
from homeroom.streaming.feeds import for_each_batch, replay

INCIDENT_COLUMNS = (STUDENT_ID, "incidenttype_nm", "incident_dt")

# An unexcused absence up to this many days after a suspension may be a miscoded suspension day.
MAX_DAYS_AFTER = 3

WINDOW_COUNTS_SCHEMA = {
    STUDENT_ID: "bigint",
    "span_start": "date",
    "span_end": "date",
    "total_rep": "bigint",
    "total_sus": "bigint",
}
MATCHES_SCHEMA = {
    STUDENT_ID: "bigint",
    "incident_dt": "date",
    "date_key": "date",
    "days_after": "int",
}


def stream_incident_counts(
    spark: SparkSession,
    data_dir: str,
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Maintain each student's reprimand and suspension counts over a four-week sliding window."""
    feeds = {"incidents": INCIDENT_COLUMNS}
    folder = output or new_folder(spark, "incident-counts")
    return replay(
        Warehouse(spark, data_dir), feeds, update_incident_counts, folder, loads
    )


def update_incident_counts(incidents: DataFrame, folder: str) -> DataFrame:
    """Count incoming incidents in 28-day windows starting each Monday and upsert updated windows."""
    key_columns = [STUDENT_ID, "span_start"]
    year = year_start(col("span_start"))
    table = KeyedTable(
        incidents.sparkSession,
        f"{folder}/counts",
        to_ddl(WINDOW_COUNTS_SCHEMA),
        key_columns,
        year,
    )
    # Windows are aligned to 1970-01-01, so a four-day offset makes them start on Mondays.
    window = F.window(
        col("incident_dt").cast("timestamp_ntz"), "28 days", "7 days", "4 days"
    )
    counts = (
        select_disciplinary_actions(incidents)
        .groupBy(STUDENT_ID, window)
        .agg(*disciplinary_action_counts())
        .withColumn("span_start", to_date("window.start"))
        .withColumn("span_end", to_date("window.end"))
        .select(*WINDOW_COUNTS_SCHEMA)
    )
    for_each_batch(
        counts,
        folder,
        lambda label, batch_df: table.upsert(label, materialize(batch_df)),
    )
    return table.read()


def stream_suspension_absences(
    spark: SparkSession,
    data_dir: str,
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Match suspensions with unexcused absences just after them, which inflate the absence rate."""
    feeds = {
        "incidents": INCIDENT_COLUMNS,
        "daily_status": [*STUDENT_DAY_KEY, "attendance_status", "excused"],
    }
    folder = output or new_folder(spark, "suspension-absences")
    return replay(
        Warehouse(spark, data_dir), feeds, update_suspension_absences, folder, loads
    )


def update_suspension_absences(
    incidents: DataFrame, daily: DataFrame, folder: str
) -> DataFrame:
    """Append each suspension-absence match once, regardless of which side arrives first.

    Both streams are unioned and aggregated by student and day. The state tracks whether there was
    an absence and the day offsets of preceding suspensions. Unlike a stream-stream join, this
    collapses duplicates before the shuffle and keeps one small state row per key.
    """
    partition_expr = year_start(col("date_key"))
    table = VersionedTable(
        daily.sparkSession, f"{folder}/matches", to_ddl(MATCHES_SCHEMA), partition_expr
    )
    day_offsets = explode(sequence(lit(0), lit(MAX_DAYS_AFTER)))
    candidate_days = (
        select_disciplinary_actions(incidents)
        .filter("suspended")
        .withColumn("days_after", day_offsets)
        .withColumn("date_key", date_add("incident_dt", "days_after"))
        .select(
            *STUDENT_DAY_KEY,
            single_day_mask(col("incident_dt"), col("date_key")).alias("gap"),
        )
    )
    absences = daily.filter(is_student_day() & is_unexcused_absence()).select(
        *STUDENT_DAY_KEY
    )
    matches = (
        candidate_days.unionByName(absences, allowMissingColumns=True)
        .groupBy(*STUDENT_DAY_KEY)
        .agg(bool_or(col("gap").isNull()).alias("absent"), bit_or("gap").alias("gaps"))
        .withColumn("days_after", day_offsets)
        .filter(col("absent") & (getbit("gaps", col("days_after")) == 1))
        .withColumn("incident_dt", date_sub("date_key", "days_after"))
        .select(*MATCHES_SCHEMA)
    )

    def append_new_matches(label: str, batch_df: DataFrame) -> None:
        batch_matches = materialize(batch_df)
        table.append(
            label,
            batch_matches.join(
                table.read(near=batch_matches), list(MATCHES_SCHEMA), "left_anti"
            ),
        )

    for_each_batch(matches, folder, append_new_matches)
    return table.read()
