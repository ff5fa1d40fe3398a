"""Source table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

STUDENT_ID = "sa_scholar_id"
LOAD_TIMESTAMP = "loaded_at"
STUDENT_DAY_KEY = [STUDENT_ID, "date_key"]
STUDENT_WEEK_KEY = [STUDENT_ID, "week_start"]
STUDENT_YEAR_KEY = ["school_year", STUDENT_ID]

# Column names and types per table. Keys are not enforced: the seven sources may contain duplicates,
# and all their columns except loaded_at are nullable. The calendar has one fully populated row per
# school year and grade.
TABLE_SCHEMAS = {
    "daily_status": {
        "sa_scholar_id": "bigint",
        "date_key": "date",
        "scholar_grade": "string",
        "school_cd": "string",
        "ell_status": "boolean",
        "sped_status": "boolean",
        "frpl_status": "boolean",
        "school_yr": "string",
        "attendance_status": "string",
        "excused": "string",
        "loaded_at": "timestamp_ntz",
    },
    "scholar_profile": {
        "sa_scholar_id": "bigint",
        "gender": "string",
        "ispreregistered": "string",
        "last_sa_day": "date",
    },
    "withdrawals": {
        "ioa_student_id": "bigint",
        "last_day": "date",
        "school_year": "string",
    },
    "enrollment": {
        "sa_scholar_id": "bigint",
        "school_yr": "string",
        "new_v_returning": "string",
        "date_key": "date",
    },
    "contacts": {"sa_scholar_id": "bigint", "address": "string"},
    "commute": {
        "sa_scholar_id": "bigint",
        "transit_time": "string",
        "walking_time": "string",
    },
    "incidents": {
        "idnumber": "bigint",
        "incidenttype_nm": "string",
        "incident_dt": "date",
        "loaded_at": "timestamp_ntz",
    },
    "term_calendar": {
        "school_year": "string",
        "scholar_grade": "string",
        "start_date": "date",
        "end_date": "date",
    },
}

SOURCES = tuple(name for name in TABLE_SCHEMAS if name != "term_calendar")

# Maps source system column names to canonical names.
CANONICAL_COLUMN_NAMES = {
    "ioa_student_id": STUDENT_ID,
    "idnumber": STUDENT_ID,
    "last_day": "last_sa_day",
    "school_yr": "school_year",
    "school_cd": "school_name",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def check_schema(table_name: str, df: DataFrame, stamped: bool = True) -> None:
    """Raise a ``SchemaError`` listing every missing or mistyped column. Extra columns are allowed.

    The load timestamp column is checked only if ``stamped`` is true.
    """
    actual_types = dict(df.dtypes)
    errors = [
        f"column {column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in TABLE_SCHEMAS[table_name].items()
        if actual_types.get(column) != expected_type
        and (stamped or column != LOAD_TIMESTAMP)
    ]
    if errors:
        raise SchemaError(
            f"Table {table_name} does not fit its declared schema: {'; '.join(errors)}"
        )


def conform_columns(df: DataFrame) -> DataFrame:
    """Rename source columns to their canonical names."""
    return df.toDF(
        *(CANONICAL_COLUMN_NAMES.get(column, column) for column in df.columns)
    )
