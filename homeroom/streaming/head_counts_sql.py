"""DuckDB reference query used by the tests to verify the final head counts."""

from homeroom.plans.attendance_sql import latest_daily_rows_sql

DAILY_HEAD_COUNTS = f"""
    SELECT school_cd AS school_name, date_key, count(*) AS listed,
        count(*) FILTER (attendance_status = 'P') AS present,
        count(*) FILTER (attendance_status = 'T') AS tardy,
        count(*) FILTER (attendance_status = 'A') AS absent,
        (present + tardy) / nullif(present + tardy + absent, 0) AS attendance_rate
    FROM {latest_daily_rows_sql("attendance_status, school_cd")} GROUP BY school_cd, date_key
"""
