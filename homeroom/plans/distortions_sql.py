"""DuckDB reference queries used to test the distortion jobs with their default arguments."""

from homeroom.plans.features_sql import DAY_COUNTS_AND_RATES, FEATURE_CTES
from homeroom.plans.upkeep_sql import STUDENT_DAYS

LONG_COMMUTE_REASONS = f"""{FEATURE_CTES}
    SELECT school_name,
        CASE
            WHEN sa_scholar_id IN (SELECT sa_scholar_id FROM journeys WHERE seconds <= 3600)
                THEN 'boundary'
            WHEN sa_scholar_id IN (SELECT sa_scholar_id FROM journeys WHERE seconds > 3600)
                THEN 'long'
            WHEN sa_scholar_id IN (SELECT sa_scholar_id FROM journeys WHERE chosen <> '')
                THEN 'unreadable'
            ELSE 'unknown'
        END AS reason,
        count(*) AS students
    FROM features WHERE school_year = '2023-2024' AND commute = 7 GROUP BY school_name, reason
"""

REPEATED_DAY_EFFECTS = f"""{FEATURE_CTES},
    settled AS (
        SELECT as_of, t.sa_scholar_id, t.scholar_grade, {DAY_COUNTS_AND_RATES}
        FROM terms t JOIN ({STUDENT_DAYS}) d ON d.sa_scholar_id = t.sa_scholar_id
        WHERE school_year = '2023-2024' AND date_key BETWEEN start_date AND least(end_date, as_of)
        GROUP BY as_of, t.sa_scholar_id, t.scholar_grade
    )
    SELECT sa_scholar_id, scholar_grade, r.total_days, r.tardy_percent, r.absent_percent,
        s.total_days AS settled_total_days, s.tardy_percent AS settled_tardy_percent,
        s.absent_percent AS settled_absent_percent
    FROM rates r JOIN settled s USING (as_of, sa_scholar_id, scholar_grade)
    WHERE r.total_days <> s.total_days OR r.tardy_percent <> s.tardy_percent
        OR r.absent_percent <> s.absent_percent
"""

ATTENDANCE_ARRIVAL_DELAYS = """
    SELECT school_cd AS school_name, date_trunc('month', date_key)::DATE AS month_start,
        count(*) AS daily_rows, avg((loaded_at < date_key + 1)::INT) AS same_day,
        avg((loaded_at < date_key + 2)::INT) AS within_a_day,
        avg((loaded_at < date_key + 8)::INT) AS within_a_week,
        avg((loaded_at < date_key + 31)::INT) AS within_a_month,
        max(loaded_at::DATE - date_key)::INT AS longest_delay_days
    FROM daily_status WHERE sa_scholar_id IS NOT NULL AND date_key IS NOT NULL GROUP BY ALL
"""
