"""DuckDB reference query used by the tests to verify the final absence alerts."""

from homeroom.streaming.attendance_sql import NON_NULL_KEY_ROWS

ABSENCE_ALERTS = f"""
    SELECT school_yr AS school_year, sa_scholar_id,
        (row_number() OVER (PARTITION BY school_yr, sa_scholar_id ORDER BY min(loaded_at)))::INT
            AS threshold,
        min(loaded_at) AS raised_at
    FROM {NON_NULL_KEY_ROWS}
    WHERE school_yr IN ('2022-2023', '2023-2024') AND attendance_status = 'A' AND excused = 'False'
    GROUP BY school_yr, sa_scholar_id, date_key QUALIFY threshold IN (5, 10, 20)
"""
