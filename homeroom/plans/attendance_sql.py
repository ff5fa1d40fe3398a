"""DuckDB reference queries that tests use to verify the output of the attendance jobs."""

YEAR_START = "year(date_key - INTERVAL 7 MONTH)::INT"


def latest_daily_rows_sql(tie_breakers: str, condition: str = "true") -> str:
    """Build a subquery that selects the most recently loaded row for each student and day."""
    return f"""(
        SELECT DISTINCT ON (sa_scholar_id, date_key) *
        FROM daily_status WHERE sa_scholar_id IS NOT NULL AND date_key IS NOT NULL AND {condition}
        ORDER BY loaded_at DESC, {tie_breakers}
    )"""


MARKED_DAYS = f"""(
    SELECT sa_scholar_id, date_key, school_cd, attendance_status AS mark, {YEAR_START} AS year_start
    FROM {latest_daily_rows_sql("attendance_status, school_cd")} WHERE attendance_status IN ('P', 'T', 'A')
)"""

DISCIPLINARY_INCIDENTS = """(
    SELECT idnumber AS sa_scholar_id, incident_dt, incidenttype_nm LIKE 'SUSPENSION%' AS suspended
    FROM incidents
    WHERE idnumber IS NOT NULL AND incident_dt IS NOT NULL
        AND regexp_matches(incidenttype_nm, '^(REPRIMAND|SUSPENSION)')
)"""

CHRONIC_ABSENCE_BY_SCHOOL = f"""
    SELECT year_start, school_cd AS school_name, count(*) AS students,
        count(*) FILTER (chronic) AS chronic_students, avg(chronic::INT) AS chronic_share
    FROM (
        SELECT year_start, school_cd, 10 * count(*) FILTER (mark = 'A') >= count(*) AS chronic
        FROM {MARKED_DAYS} WHERE school_cd IS NOT NULL
        GROUP BY year_start, school_cd, sa_scholar_id HAVING count(*) >= 10
    ) GROUP BY ALL
"""

ABSENCE_STREAKS = f"""
    SELECT sa_scholar_id, min(date_key) AS first_day, max(date_key) AS last_day,
        count(*) AS absent_days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY sa_scholar_id ORDER BY date_key)
            - row_number() OVER (PARTITION BY sa_scholar_id, mark ORDER BY date_key) AS island
        FROM {MARKED_DAYS}
    )
    WHERE mark = 'A' GROUP BY sa_scholar_id, year_start, island HAVING count(*) >= 3
"""

ROLLING_ATTENDANCE_RATES = f"""
    WITH marked AS {MARKED_DAYS}
    SELECT sa_scholar_id, week_start, count(*) AS marked_days,
        count(*) FILTER (mark = 'A') AS absent_days, count(*) FILTER (mark = 'T') AS tardy_days,
        absent_days / marked_days AS absence_rate,
        coalesce(tardy_days / nullif(marked_days - absent_days, 0), 0) AS tardy_rate
    FROM (
        SELECT DISTINCT sa_scholar_id, date_trunc('week', date_key)::DATE AS week_start FROM marked
    )
    JOIN marked USING (sa_scholar_id)
    WHERE date_key BETWEEN week_start - 21 AND week_start + 6 GROUP BY sa_scholar_id, week_start
"""

ABSENCE_AROUND_SUSPENSIONS = f"""
    SELECT sa_scholar_id, incident_dt,
        count(*) FILTER (incident_dt - date_key BETWEEN 1 AND 28) AS marked_before,
        count(*) FILTER (incident_dt - date_key BETWEEN 1 AND 28 AND mark = 'A') AS absent_before,
        count(*) FILTER (date_key - incident_dt BETWEEN 1 AND 28) AS marked_after,
        count(*) FILTER (date_key - incident_dt BETWEEN 1 AND 28 AND mark = 'A') AS absent_after
    FROM (SELECT DISTINCT sa_scholar_id, incident_dt FROM {DISCIPLINARY_INCIDENTS} WHERE suspended)
    LEFT JOIN {MARKED_DAYS} USING (sa_scholar_id) GROUP BY sa_scholar_id, incident_dt
"""

SCHOOL_TRANSFER_FLOWS = f"""
    SELECT year_start, from_school, to_school, count(*) AS moves,
        count(DISTINCT sa_scholar_id) AS students
    FROM (
        SELECT sa_scholar_id, {YEAR_START} AS year_start, school_cd AS to_school,
            lag(school_cd) OVER (PARTITION BY sa_scholar_id, year_start ORDER BY date_key)
                AS from_school
        FROM {latest_daily_rows_sql("school_cd", "school_cd IS NOT NULL")}
    ) SEMI JOIN scholar_profile USING (sa_scholar_id)
    WHERE from_school <> to_school GROUP BY ALL
"""

INCIDENTS_BY_SCHOOL = f"""
    SELECT school_name, date_trunc('month', incident_dt)::DATE AS month_start,
        count(*) FILTER (NOT suspended) AS reprimands, count(*) FILTER (suspended) AS suspensions,
        count(DISTINCT i.sa_scholar_id) FILTER (suspended) AS suspended_students
    FROM {DISCIPLINARY_INCIDENTS} i ASOF LEFT JOIN (
        SELECT sa_scholar_id, date_key, min(school_cd) AS school_name
        FROM daily_status WHERE school_cd IS NOT NULL AND date_key IS NOT NULL GROUP BY ALL
    ) d ON i.sa_scholar_id = d.sa_scholar_id AND incident_dt >= date_key
    GROUP BY school_name, month_start
"""

EXACT_STUDENTS_SERVED = """
    SELECT ['school_month', 'school', 'month', 'network'][1 + grouping(school_name, month_start)]
            AS scope,
        school_name, month_start, count(*) AS attended_rows,
        count(DISTINCT sa_scholar_id) AS students
    FROM (
        SELECT sa_scholar_id, school_cd AS school_name,
            date_trunc('month', date_key)::DATE AS month_start
        FROM daily_status WHERE attendance_status IN ('P', 'T')
    )
    WHERE COLUMNS(*) IS NOT NULL GROUP BY CUBE (school_name, month_start) HAVING count(*) > 0
"""
