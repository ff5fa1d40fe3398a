"""Streaming jobs that maintain each student's attendance rates and latest status."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from homeroom.functions.attendance import (
    DAY_COUNT_COLUMNS,
    STUDENT_STATUS_COLUMNS,
    attendance_was_taken,
    day_counts,
    is_student_day,
    totals_and_rates,
)
from homeroom.functions.dates import school_start_year
from homeroom.operators.picks import first_row
from homeroom.periods import STANDARD_YEARS
from homeroom.sources.layered import KeyedTable, LayeredTable
from homeroom.sources.loads import DEFAULT_LOADS
from homeroom.sources.schemas import (
    STUDENT_ID,
    STUDENT_DAY_KEY,
    STUDENT_YEAR_KEY,
    to_ddl,
)
from homeroom.sources.storage import materialize, new_folder
from homeroom.sources.warehouse import Warehouse
from homeroom.streaming.feeds import for_each_batch, replay

RATES_SCHEMA = {
    "school_year": "string",
    STUDENT_ID: "bigint",
    **dict.fromkeys(DAY_COUNT_COLUMNS, "bigint"),
    "total_days": "bigint",
    "tardy_percent": "double",
    "absent_percent": "double",
}
LATEST_STATUS_SCHEMA = {
    STUDENT_ID: "bigint",
    "date_key": "date",
    "school_name": "string",
    "ell_status": "boolean",
    "sped_status": "boolean",
    "frpl_status": "boolean",
}


def stream_attendance_rates(
    spark: SparkSession,
    data_dir: str,
    school_years: tuple[str, ...] = STANDARD_YEARS,
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Maintain each student's year-to-date tardy and absence rates from the attendance feed."""
    feeds = {
        "daily_status": [
            *STUDENT_DAY_KEY,
            "school_year",
            "attendance_status",
            "excused",
        ]
    }
    update_fn = partial(update_attendance_rates, school_years=school_years)
    folder = output or new_folder(spark, "attendance-rates")
    return replay(Warehouse(spark, data_dir), feeds, update_fn, folder, loads)


def update_attendance_rates(
    daily: DataFrame, folder: str, school_years: Sequence[str] = STANDARD_YEARS
) -> DataFrame:
    """Count incoming rows in streaming state, including duplicates, and upsert the updated rates."""
    year = school_start_year(col("school_year"))
    table = KeyedTable(
        daily.sparkSession,
        f"{folder}/rates",
        to_ddl(RATES_SCHEMA),
        STUDENT_YEAR_KEY,
        year,
    )
    is_eligible = (
        is_student_day()
        & attendance_was_taken()
        & col("school_year").isin(*school_years)
    )
    counts = daily.filter(is_eligible).groupBy(*STUDENT_YEAR_KEY).agg(*day_counts())
    rates = counts.withColumns(totals_and_rates()).select(*RATES_SCHEMA)
    for_each_batch(
        rates,
        folder,
        lambda label, batch_df: table.upsert(label, materialize(batch_df)),
    )
    return table.read()


def stream_latest_status(
    spark: SparkSession,
    data_dir: str,
    loads: int = DEFAULT_LOADS,
    output: str | None = None,
) -> DataFrame:
    """Maintain each student's current school and support flags from the attendance feed."""
    feeds = {"daily_status": [*LATEST_STATUS_SCHEMA, "attendance_status"]}
    folder = output or new_folder(spark, "latest-status")
    return replay(
        Warehouse(spark, data_dir), feeds, update_latest_status, folder, loads
    )


def update_latest_status(daily: DataFrame, folder: str) -> DataFrame:
    """Upsert each student's latest status by date. Late rows for older dates have no effect."""
    latest_first = [desc("date_key"), *map(asc_nulls_last, STUDENT_STATUS_COLUMNS)]
    keep_latest = partial(first_row, keys=[STUDENT_ID], order=latest_first)
    table = LayeredTable(
        daily.sparkSession,
        f"{folder}/standings",
        to_ddl(LATEST_STATUS_SCHEMA),
        keep_latest,
    )

    def process_batch(label: str, batch_df: DataFrame) -> None:
        table.add(
            label,
            batch_df.groupBy(STUDENT_ID, *STUDENT_STATUS_COLUMNS).agg(
                F.max("date_key").alias("date_key")
            ),
        )

    status_stream = daily.filter(is_student_day() & attendance_was_taken()).select(
        *LATEST_STATUS_SCHEMA
    )
    for_each_batch(status_stream, folder, process_batch)
    return table.read()
