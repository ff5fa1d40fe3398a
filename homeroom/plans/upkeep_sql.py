"""DuckDB reference queries for the table maintenance jobs' default outputs, used in tests."""

from homeroom.plans.attendance_sql import latest_daily_rows_sql
from homeroom.plans.features_sql import scoring_features_sql

WEEKLY_SCORING_FEATURES = scoring_features_sql(
    "generate_series(DATE '2023-08-09', DATE '2024-06-19', INTERVAL 7 DAY)"
)

CURRENT_FEATURES = f"""
    SELECT *, min(run_date) OVER student AS first_run_date, run_date = DATE '2024-02-14' AS active
    FROM ({scoring_features_sql("['2023-12-13', '2024-01-17', '2024-02-14']")})
    WINDOW student AS (PARTITION BY sa_scholar_id) QUALIFY run_date = max(run_date) OVER student
"""

STUDENT_DAYS = "FROM " + latest_daily_rows_sql(
    "attendance_status, school_cd, excused, scholar_grade, school_yr,"
    " ell_status, sped_status, frpl_status"
)

_STATUS_HISTORY_COLUMNS = (
    "school_cd, scholar_grade, ell_status, sped_status, frpl_status"
)
STATUS_HISTORY = f"""
    SELECT sa_scholar_id, min(date_key) AS valid_from,
        lead(min(date_key)) OVER (PARTITION BY sa_scholar_id ORDER BY min(date_key)) AS valid_to,
        max(date_key) AS last_seen, count(*) AS listed_days, {_STATUS_HISTORY_COLUMNS}
    FROM (
        SELECT *, row_number() OVER (PARTITION BY sa_scholar_id ORDER BY date_key)
            - row_number() OVER (PARTITION BY sa_scholar_id, {_STATUS_HISTORY_COLUMNS} ORDER BY date_key) AS island
        FROM {latest_daily_rows_sql(_STATUS_HISTORY_COLUMNS)}
    ) GROUP BY sa_scholar_id, island, {_STATUS_HISTORY_COLUMNS}
"""
