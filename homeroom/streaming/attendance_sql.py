"""DuckDB reference queries used by the tests to verify the attendance streams' final tables."""

from homeroom.plans.features_sql import DAY_COUNTS_AND_RATES

NON_NULL_KEY_ROWS = (
    "(FROM daily_status WHERE sa_scholar_id IS NOT NULL AND date_key IS NOT NULL)"
)

YEAR_TO_DATE_RATES = f"""
    SELECT * EXCLUDE (total_for_tardy) FROM (
        SELECT school_yr AS school_year, sa_scholar_id, {DAY_COUNTS_AND_RATES}
        FROM {NON_NULL_KEY_ROWS}
        WHERE school_yr IN ('2022-2023', '2023-2024') AND attendance_status <> 'N/A'
        GROUP BY school_yr, sa_scholar_id
    )
"""

CURRENT_STATUS = f"""
    SELECT DISTINCT ON (sa_scholar_id)
        sa_scholar_id, date_key, school_cd AS school_name, ell_status, sped_status, frpl_status
    FROM {NON_NULL_KEY_ROWS} WHERE attendance_status <> 'N/A'
    ORDER BY date_key DESC, school_cd, ell_status, sped_status, frpl_status
"""
