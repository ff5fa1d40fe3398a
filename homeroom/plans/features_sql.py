"""What the feature jobs return for the standard run date, stated row by row in DuckDB SQL.

These statements share no code with the jobs; the tests compare the two.
"""

STANDARD_PERIODS = """
    SELECT '2022-2023' AS school_year, DATE '2023-01-17' AS as_of
    UNION ALL SELECT '2023-2024', DATE '2024-01-17'
"""

_SPACE = r"[ \t\n\v\f\r]*"
DECIMAL_NUMBER = (
    f"{_SPACE}([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?){_SPACE}"
)

DAY_COUNTS_AND_RATES = """
    count(*) FILTER (attendance_status = 'P') AS present_days,
    count(*) FILTER (attendance_status = 'T') AS tardy_days,
    present_days + tardy_days AS total_for_tardy,
    count(*) FILTER (attendance_status = 'A' AND excused = 'False') AS absent_days,
    count(*) FILTER (attendance_status = 'A' AND excused = 'True') AS excused_absent_days,
    total_for_tardy + absent_days + excused_absent_days AS total_days,
    coalesce((20000 * tardy_days + total_for_tardy) // nullif(2 * total_for_tardy, 0), 0) / 10000
        AS tardy_percent,
    coalesce((20000 * absent_days + total_days) // nullif(2 * total_days, 0), 0) / 10000
        AS absent_percent
"""


def build_feature_ctes(
    periods: str = STANDARD_PERIODS,
    daily_status: str = "daily_status",
    incidents: str = "incidents",
    enrollment: str = "enrollment",
) -> str:
    """A ``WITH`` clause that names every step from ``periods`` to ``features``."""
    return f"""
WITH periods AS ({periods}),
cohort AS (
    SELECT DISTINCT school_year, as_of, d.sa_scholar_id,
        if(scholar_grade = 'K', '0', scholar_grade) AS scholar_grade
    FROM periods
    JOIN {daily_status} d ON date_key = as_of
    JOIN scholar_profile p ON p.sa_scholar_id = d.sa_scholar_id
    WHERE ispreregistered = 'No' AND coalesce(last_sa_day > as_of, true)
),
terms AS (SELECT * FROM cohort JOIN term_calendar USING (school_year, scholar_grade)),
history AS (
    SELECT as_of, school_year, sa_scholar_id, t.scholar_grade, start_date, end_date, date_key,
        school_cd AS school_name, ell_status, sped_status, frpl_status, attendance_status, excused
    FROM terms t JOIN {daily_status} d USING (sa_scholar_id)
    WHERE attendance_status <> 'N/A' AND date_key BETWEEN start_date AND least(end_date, as_of)
),
rates AS (
    SELECT as_of, school_year, sa_scholar_id, scholar_grade, {DAY_COUNTS_AND_RATES}
    FROM history GROUP BY as_of, school_year, sa_scholar_id, scholar_grade
),
standing AS (
    SELECT DISTINCT ON (as_of, sa_scholar_id) as_of, school_year, sa_scholar_id, date_key,
        school_name, ell_status, sped_status, frpl_status
    FROM history ORDER BY date_key DESC, school_name, ell_status, sped_status, frpl_status
),
exits AS (
    SELECT school_year, ioa_student_id AS sa_scholar_id,
        first(last_day ORDER BY last_day DESC NULLS FIRST) AS last_sa_day, count(*) AS record_count
    FROM withdrawals
    WHERE ioa_student_id IS NOT NULL AND school_year IN (SELECT school_year FROM periods)
    GROUP BY ALL
),
outcomes AS (
    SELECT as_of, school_year, sa_scholar_id, scholar_grade, start_date, end_date, last_sa_day,
        coalesce(last_sa_day + (scholar_grade = '12')::INT < end_date, false) AS attrited,
        coalesce(last_sa_day < start_date + 7, false) AS early_leaver
    FROM terms LEFT JOIN exits USING (school_year, sa_scholar_id)
),
newcomers AS (
    SELECT as_of, school_year, sa_scholar_id, scholar_grade, new_v_returning,
        scholar_grade = '0'
            OR coalesce(new_v_returning = 'New', scholar_grade IN ('1', '2', '3', '4'))
            AS new_scholar
    FROM cohort LEFT JOIN (
        SELECT DISTINCT ON (school_yr, sa_scholar_id)
            school_yr AS school_year, sa_scholar_id, new_v_returning
        FROM {enrollment} ORDER BY date_key DESC NULLS FIRST, new_v_returning
    ) USING (school_year, sa_scholar_id)
    WHERE scholar_grade IS NOT NULL
),
addresses AS (
    SELECT sa_scholar_id, min(address) AS address
    FROM contacts SEMI JOIN cohort USING (sa_scholar_id) GROUP BY ALL
),
journeys AS (
    SELECT sa_scholar_id, coalesce(nullif(transit_time, ''), walking_time) AS chosen,
        try_cast(regexp_extract(chosen, '^{DECIMAL_NUMBER}$', 1) AS DOUBLE) AS seconds
    FROM commute WHERE sa_scholar_id IS NOT NULL
),
bands AS (
    SELECT sa_scholar_id, min(coalesce(band, 7)) AS commute
    FROM journeys LEFT JOIN (
        VALUES (1, NULL, 599), (2, 600, 1199), (3, 1200, 1799), (4, 1800, 2399), (5, 2400, 2999),
            (6, 3000, 3599)
    ) AS edges (band, above, up_to) ON seconds <= up_to AND coalesce(seconds > above, true)
    GROUP BY ALL
),
conduct AS (
    SELECT as_of, school_year, idnumber AS sa_scholar_id,
        count(*) FILTER (kind = 'REPRIMAND') AS total_rep,
        count(*) FILTER (kind = 'SUSPENSION') AS total_sus
    FROM periods
    JOIN (
        VALUES ('2022-2023', 'REPRIMAND', DATE '2022-08-08'),
            ('2022-2023', 'SUSPENSION', DATE '2022-08-08'),
            ('2023-2024', 'REPRIMAND', DATE '2023-08-07'),
            ('2023-2024', 'SUSPENSION', DATE '2023-08-08')
    ) AS counted (school_year, kind, since) USING (school_year)
    JOIN {incidents} i ON starts_with(incidenttype_nm, kind) AND incident_dt BETWEEN since AND as_of
    WHERE idnumber IS NOT NULL GROUP BY ALL
),
genders AS (
    SELECT sa_scholar_id, bool_and(gender IS NOT DISTINCT FROM 'Female') AS gender_female
    FROM scholar_profile GROUP BY ALL
),
features AS (
    SELECT DISTINCT ON (as_of, sa_scholar_id) school_year,
        sa_scholar_id, last_sa_day, new_scholar, start_date, end_date, as_of AS run_date, attrited,
        gender_female, ell_status, sped_status, frpl_status, tardy_percent, absent_percent,
        total_days, coalesce(total_rep, 0) AS total_rep, coalesce(total_sus, 0) AS total_sus,
        scholar_grade, school_name, address, coalesce(bands.commute, 7) AS commute
    FROM rates
    JOIN outcomes USING (as_of, school_year, sa_scholar_id, scholar_grade)
    JOIN newcomers USING (as_of, school_year, sa_scholar_id, scholar_grade)
    JOIN standing USING (as_of, school_year, sa_scholar_id)
    JOIN genders USING (sa_scholar_id)
    LEFT JOIN conduct USING (as_of, school_year, sa_scholar_id)
    LEFT JOIN addresses USING (sa_scholar_id)
    LEFT JOIN bands USING (sa_scholar_id)
    WHERE NOT early_leaver ORDER BY start_date, scholar_grade
)"""


def scoring_features_sql(run_dates: str) -> str:
    """The 2023-2024 feature rows for each date of the list expression ``run_dates``."""
    periods = f"SELECT '2023-2024' AS school_year, unnest({run_dates})::DATE AS as_of"
    return f"{build_feature_ctes(periods)} SELECT * EXCLUDE (school_year) FROM features"


FEATURE_CTES = build_feature_ctes()

BOTH_FEATURE_TABLES = f"{FEATURE_CTES} SELECT * FROM features"
TRAINING_FEATURES = f"""{FEATURE_CTES}
    SELECT * EXCLUDE (school_year) FROM features WHERE school_year = '2022-2023'
"""
SCORING_FEATURES = scoring_features_sql("['2024-01-17']")
ENROLLED_COHORT = f"{FEATURE_CTES} SELECT * FROM cohort"
COHORT_HISTORY = f"{FEATURE_CTES} SELECT * EXCLUDE (as_of) FROM history"
ATTENDANCE_RATES = f"{FEATURE_CTES} SELECT * EXCLUDE (as_of) FROM rates"
LATEST_STATUS = f"{FEATURE_CTES} SELECT * EXCLUDE (as_of) FROM standing"
LATEST_WITHDRAWAL = f"{FEATURE_CTES} SELECT * FROM exits"
ATTRITION_LABELS = f"{FEATURE_CTES} SELECT * EXCLUDE (as_of) FROM outcomes"
NEW_SCHOLAR_FLAGS = f"{FEATURE_CTES} SELECT * EXCLUDE (as_of) FROM newcomers"
FIRST_ADDRESS = f"{FEATURE_CTES} SELECT * FROM addresses"
INCIDENT_COUNTS = f"{FEATURE_CTES} SELECT * EXCLUDE (as_of) FROM conduct"
COMMUTE_BUCKETS = f"""{FEATURE_CTES}
    SELECT *, if(commute = 7, '>60', concat(10 * commute - 10, '-', 10 * commute)) || ' min'
        AS commute_label
    FROM bands
"""

_POINT_IN_TIME_CTES = build_feature_ctes(
    daily_status="(FROM daily_status WHERE loaded_at < TIMESTAMP '2023-01-18')",
    incidents="(FROM incidents WHERE loaded_at < TIMESTAMP '2023-01-18')",
    enrollment="(FROM enrollment WHERE date_key <= DATE '2023-01-17')",
)
POINT_IN_TIME_FEATURES = f"""
    WITH as_known AS (
        {_POINT_IN_TIME_CTES}
        SELECT * EXCLUDE (school_year) FROM features WHERE school_year = '2022-2023'
    ),
    ordinary AS ({TRAINING_FEATURES})
    SELECT *, false AS changed_by_hindsight FROM (FROM as_known INTERSECT FROM ordinary)
    UNION ALL SELECT *, true FROM (FROM as_known EXCEPT FROM ordinary)
"""
