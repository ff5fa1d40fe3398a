"""DuckDB reference queries for testing the outcome jobs with default arguments."""

from homeroom.plans.features_sql import (
    BOTH_FEATURE_TABLES,
    FEATURE_CTES,
    build_feature_ctes,
)

_ATTRITION_AGGREGATES = """
    count(*) AS students, count(*) FILTER (attrited) AS leavers,
    avg(attrited::INT) AS attrition_rate
"""

FEATURE_LEVELS = f"""(
    SELECT school_year, attrited,
        unnest([
            'new_scholar', 'scholar_grade', 'gender_female', 'ell_status', 'sped_status',
            'tardy_percent', 'absent_percent', 'total_rep', 'total_sus', 'commute', 'school_name'
        ]) AS feature,
        unnest([
            new_scholar::VARCHAR, scholar_grade, gender_female::VARCHAR, ell_status::VARCHAR,
            sped_status::VARCHAR,
            len([step FOR step IN [0.02, 0.05, 0.1, 0.2] IF tardy_percent >= step])::VARCHAR,
            len([step FOR step IN [0.02, 0.05, 0.1, 0.2] IF absent_percent >= step])::VARCHAR,
            least(total_rep, 5)::VARCHAR, least(total_sus, 5)::VARCHAR, commute::VARCHAR,
            school_name
        ]) AS feature_value
    FROM ({BOTH_FEATURE_TABLES})
)"""

ATTRITION_RATE_ROLLUP = f"""{FEATURE_CTES}
    SELECT school_year,
        ['school_grade', 'school', 'grade', 'network'][1 + grouping(school_name, scholar_grade)]
            AS scope,
        school_name, scholar_grade, {_ATTRITION_AGGREGATES}
    FROM features GROUP BY school_year, CUBE (school_name, scholar_grade)
"""

ATTRITION_BY_FEATURE_LEVEL = f"""
    WITH levels AS (FROM {FEATURE_LEVELS} WHERE school_year = '2022-2023')
    SELECT feature, feature_value, {_ATTRITION_AGGREGATES},
        avg(attrited::INT) / (SELECT nullif(avg(attrited::INT), 0) FROM levels) AS lift
    FROM levels GROUP BY feature, feature_value
"""

_SEPTEMBER_PERIOD = "SELECT '2022-2023' AS school_year, DATE '2022-09-14' AS as_of"
RETENTION_CURVES = f"""{build_feature_ctes(_SEPTEMBER_PERIOD)},
    timed AS (
        SELECT school_name, attrited,
            (if(attrited, last_sa_day, end_date) - run_date)::INT AS duration
        FROM features WHERE duration >= 1
    ),
    days AS (
        SELECT d.school_name, day_no, count(*) AS at_risk,
            count(*) FILTER (duration = day_no AND attrited) AS leavers,
            count(*) FILTER (duration = day_no AND NOT attrited) AS censored
        FROM (SELECT DISTINCT school_name, duration AS day_no FROM timed) d
        JOIN timed t ON t.school_name IS NOT DISTINCT FROM d.school_name AND duration >= day_no
        GROUP BY d.school_name, day_no
    )
    SELECT *, product(1 - leavers / at_risk) OVER (PARTITION BY school_name ORDER BY day_no)
        AS retained
    FROM days
"""

YEAR_TO_YEAR_PROGRESSION = f"""{FEATURE_CTES}
    SELECT a.school_name, a.scholar_grade, count(*) AS students,
        count(*) FILTER (b.scholar_grade::INT - a.scholar_grade::INT = 1) AS promoted,
        count(*) FILTER (b.scholar_grade::INT - a.scholar_grade::INT = 0) AS held_back,
        count(*) FILTER (b.scholar_grade::INT - a.scholar_grade::INT NOT IN (0, 1)) AS other_grade,
        count(*) FILTER (b.sa_scholar_id IS NULL) AS gone,
        count(*) FILTER (a.school_name = b.school_name) AS same_school
    FROM features a
    LEFT JOIN features b ON b.sa_scholar_id = a.sa_scholar_id AND b.school_year = '2023-2024'
    WHERE a.school_year = '2022-2023' GROUP BY a.school_name, a.scholar_grade
"""

ATTENDANCE_BEFORE_WITHDRAWAL = f"""{FEATURE_CTES}
    SELECT school_year, ((last_sa_day - date_key) // 7)::INT AS weeks_before,
        count(DISTINCT sa_scholar_id) AS students, count(*) AS marked_days,
        count(*) FILTER (attendance_status = 'A') AS absent_days,
        count(*) FILTER (attendance_status = 'T') AS tardy_days,
        absent_days / marked_days AS absence_rate
    FROM features JOIN daily_status USING (sa_scholar_id)
    WHERE attrited AND last_sa_day - date_key BETWEEN 0 AND 83
        AND attendance_status IN ('P', 'T', 'A')
    GROUP BY school_year, weeks_before
"""
