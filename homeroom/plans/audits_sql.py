"""DuckDB reference queries used to test the audit jobs with their default arguments."""

from homeroom.plans.attendance_sql import YEAR_START
from homeroom.plans.features_sql import FEATURE_CTES, build_feature_ctes

_RUN_DATES = """(
    SELECT unnest(generate_series(DATE '2023-08-07', DATE '2024-06-21', INTERVAL 1 DAY))::DATE
        AS run_date
)"""
_ALL_PERIODS = f"""
    SELECT '2023-2024' AS school_year, run_date AS as_of FROM {_RUN_DATES}
    UNION ALL SELECT '2022-2023', run_date - 365 FROM {_RUN_DATES}
"""
RUN_DATE_READINESS = f"""{build_feature_ctes(_ALL_PERIODS)}
    SELECT *, scoring_students > 0 AND training_leavers BETWEEN 1 AND training_students - 1 AS ready
    FROM (
        SELECT run_date, run_date - 365 AS training_as_of,
            (SELECT count(DISTINCT sa_scholar_id) FROM cohort WHERE as_of = run_date)
                AS scoring_students,
            (SELECT count(DISTINCT sa_scholar_id) FROM cohort WHERE as_of = run_date - 365)
                AS training_students,
            (
                SELECT count(DISTINCT sa_scholar_id) FROM outcomes
                WHERE as_of = run_date - 365 AND attrited AND NOT early_leaver
            ) AS training_leavers
        FROM {_RUN_DATES}
    )
"""

COHORT_FUNNEL = f"""{FEATURE_CTES},
    listed AS (
        SELECT DISTINCT school_year, sa_scholar_id
        FROM periods JOIN daily_status ON date_key = as_of WHERE sa_scholar_id IS NOT NULL
    ),
    reached AS (
        SELECT school_year, sa_scholar_id, 1 AS stage, 'no_profile' AS outcome FROM listed
        UNION SELECT school_year, sa_scholar_id, 2, 'preregistered'
            FROM listed JOIN scholar_profile USING (sa_scholar_id)
        UNION SELECT school_year, sa_scholar_id, 3, 'already_left'
            FROM listed JOIN scholar_profile USING (sa_scholar_id) WHERE ispreregistered = 'No'
        UNION SELECT school_year, sa_scholar_id, 4, 'unknown_grade' FROM cohort
        UNION SELECT school_year, sa_scholar_id, 5, 'no_valid_attendance' FROM terms
        UNION SELECT school_year, sa_scholar_id, 6, 'early_leaver' FROM history
        UNION SELECT school_year, sa_scholar_id, 7, 'included' FROM features
    )
    SELECT school_year, sa_scholar_id, arg_max(outcome, stage) AS outcome FROM reached GROUP BY ALL
"""

EXIT_DATE_RECONCILIATION = """
    SELECT *,
        CASE
            WHEN profile_last_day = withdrawal_last_day THEN 'same'
            WHEN profile_last_day <> withdrawal_last_day THEN 'different'
            WHEN profile_last_day IS NULL THEN 'withdrawal_only'
            ELSE 'profile_only'
        END AS agreement,
        (withdrawal_last_day - profile_last_day)::INT AS gap_days,
        (last_attended > profile_last_day OR last_attended > withdrawal_last_day) IS TRUE
            AS attended_after_exit
    FROM (
        SELECT sa_scholar_id, max(last_sa_day) AS profile_last_day,
            max(last_day) AS withdrawal_last_day, max(date_key) AS last_attended
        FROM (
            SELECT sa_scholar_id, last_sa_day FROM scholar_profile
            UNION ALL BY NAME SELECT ioa_student_id AS sa_scholar_id, last_day FROM withdrawals
            UNION ALL BY NAME SELECT sa_scholar_id, date_key
                FROM daily_status WHERE attendance_status IN ('P', 'T')
        ) GROUP BY ALL
    )
    WHERE sa_scholar_id IS NOT NULL AND coalesce(profile_last_day, withdrawal_last_day) IS NOT NULL
"""

OBSERVED_TERM_DATES = """
    SELECT school_year, school_name, scholar_grade, min(date_key) AS first_day,
        max(date_key) AS last_day, count(*) AS session_days,
        min(date_key - start_date)::INT AS start_shift, max(date_key - end_date)::INT AS end_shift
    FROM (
        SELECT c.school_year, c.scholar_grade, start_date, end_date, school_cd AS school_name,
            date_key
        FROM daily_status d JOIN term_calendar c ON school_yr = school_year
            AND if(d.scholar_grade = 'K', '0', d.scholar_grade) = c.scholar_grade
        WHERE sa_scholar_id IS NOT NULL AND date_key IS NOT NULL AND school_cd IS NOT NULL
        GROUP BY ALL
        HAVING 2 * count(DISTINCT sa_scholar_id) FILTER (attendance_status IN ('P', 'T'))
            >= count(DISTINCT sa_scholar_id)
    ) GROUP BY ALL
"""

MISSING_ATTENDANCE_DAYS = f"""
    WITH days AS (FROM daily_status WHERE sa_scholar_id IS NOT NULL AND date_key IS NOT NULL),
    opened AS (SELECT DISTINCT school_cd, date_key FROM days WHERE attendance_status IN ('P', 'T')),
    stays AS (
        SELECT sa_scholar_id, school_cd, min(date_key) AS first_day, max(date_key) AS last_day
        FROM days SEMI JOIN scholar_profile USING (sa_scholar_id)
        GROUP BY sa_scholar_id, school_cd, {YEAR_START}
    ),
    expected AS (
        SELECT sa_scholar_id, school_cd AS school_name, date_key
        FROM stays JOIN opened USING (school_cd) WHERE date_key BETWEEN first_day AND last_day
    )
    FROM expected ANTI JOIN days USING (sa_scholar_id, date_key)
"""
