"""DuckDB reference query for the enrollment ledger."""

ENROLLMENT_LEDGER = """
WITH placed AS (
    SELECT sa_scholar_id, date_trunc('month', date_key)::DATE AS month_start,
        first(school_cd ORDER BY date_key DESC, school_cd) AS school
    FROM daily_status SEMI JOIN scholar_profile USING (sa_scholar_id)
    WHERE date_key IS NOT NULL AND school_cd IS NOT NULL AND attendance_status IN ('P', 'T')
    GROUP BY ALL
),
months AS (
    SELECT month_start, lag(month_start) OVER (ORDER BY month_start) AS previous
    FROM (SELECT DISTINCT month_start FROM placed)
),
carried AS (
    SELECT sa_scholar_id, months.month_start, previous, school AS earlier
    FROM placed JOIN months ON placed.month_start = previous
),
compared AS (
    SELECT month_start, earlier, school AS later, EXISTS (
        FROM withdrawals WHERE ioa_student_id = sa_scholar_id
            AND last_day >= previous AND last_day < month_start + INTERVAL 1 MONTH
    ) AS has_exit
    FROM carried FULL JOIN placed USING (sa_scholar_id, month_start)
)
SELECT month_start, school_name,
    count(*) FILTER (earlier = school_name) AS opening,
    count(*) FILTER (earlier IS NULL) AS entered,
    count(*) FILTER (earlier <> school_name) AS moved_in,
    count(*) FILTER (later <> school_name) AS moved_out,
    count(*) FILTER (later IS NULL AND has_exit) AS withdrawn,
    count(*) FILTER (later IS NULL AND NOT has_exit) AS unexplained,
    count(*) FILTER (later = school_name) AS closing
FROM (SELECT *, unnest(list_distinct([earlier, later])) AS school_name FROM compared)
GROUP BY ALL
"""
