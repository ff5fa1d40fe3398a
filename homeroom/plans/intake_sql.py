"""DuckDB reference queries for testing the ingestion jobs."""

from homeroom.plans.features_sql import DECIMAL_NUMBER
from homeroom.sources.schemas import CANONICAL_COLUMN_NAMES, SOURCES, TABLE_SCHEMAS

STAGED_COLUMN_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{CANONICAL_COLUMN_NAMES.get(column, column)}' AS column_name,
        count(*) AS row_count, count(*) - count({column}) AS null_count,
        count(*) FILTER ({column}::VARCHAR = '') AS empty_count
    FROM {table}
    """ for table in SOURCES for column in TABLE_SCHEMAS[table])

_TABLE_SPECIFIC_RULES = {
    "daily_status": {
        "null_date": "date_key IS NULL",
        "unknown_grade": "regexp_full_match(scholar_grade, 'K|[0-9]|1[0-2]') IS NOT TRUE",
        "unknown_status": "(attendance_status IN ('P', 'T', 'A', 'N/A')) IS NOT TRUE",
        "unclear_excuse": "attendance_status = 'A' AND (excused IN ('True', 'False')) IS NOT TRUE",
    },
    "enrollment": {"null_date": "date_key IS NULL"},
    "withdrawals": {"null_date": "last_day IS NULL"},
    "incidents": {"null_date": "incident_dt IS NULL"},
    "commute": {
        "bad_number": f"""NOT regexp_full_match(transit_time, '|{DECIMAL_NUMBER}')
            OR NOT regexp_full_match(walking_time, '|{DECIMAL_NUMBER}')"""
    },
}


def _failure_count_exprs(table: str) -> dict[str, str]:
    id_column = next(iter(TABLE_SCHEMAS[table]))
    violations = {
        "null_id": f"{id_column} IS NULL",
        **_TABLE_SPECIFIC_RULES.get(table, {}),
    }
    if table != "scholar_profile":
        violations[
            "no_profile"
        ] = f"""{id_column} IS NOT NULL
            AND NOT EXISTS (FROM scholar_profile p WHERE p.sa_scholar_id = t.{id_column})"""
    failure_counts = {
        rule: f"(SELECT count(*) FROM {table} t WHERE {condition})"
        for rule, condition in violations.items()
    }
    failure_counts["repeated_row"] = (
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"
    )
    if table in ("scholar_profile", "commute"):
        failure_counts["repeated_id"] = (
            f"count({id_column}) - count(DISTINCT {id_column})"
        )
    return failure_counts


SOURCE_FAILURE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS checked_rows,
        {count_expr} AS failed_rows
    FROM {table}
    """ for table in SOURCES for rule, count_expr in _failure_count_exprs(table).items()
)
