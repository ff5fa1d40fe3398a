"""DuckDB reference queries used by the tests to verify the incident streams' final tables."""

from homeroom.plans.attendance_sql import DISCIPLINARY_INCIDENTS

SLIDING_INCIDENT_COUNTS = f"""
    SELECT sa_scholar_id, span_start, span_start + 28 AS span_end,
        count(*) FILTER (NOT suspended) AS total_rep, count(*) FILTER (suspended) AS total_sus
    FROM (
        SELECT *, date_trunc('week', incident_dt)::DATE - unnest([0, 7, 14, 21]) AS span_start
        FROM {DISCIPLINARY_INCIDENTS}
    ) GROUP BY sa_scholar_id, span_start
"""

ABSENCES_AFTER_SUSPENSIONS = f"""
    SELECT DISTINCT sa_scholar_id, incident_dt, date_key,
        (date_key - incident_dt)::INT AS days_after
    FROM {DISCIPLINARY_INCIDENTS} JOIN daily_status USING (sa_scholar_id)
    WHERE suspended AND attendance_status = 'A' AND excused = 'False' AND days_after BETWEEN 0 AND 3
"""
