"""Reference SQL statements, keyed by job name, for jobs whose results can be expressed in SQL."""

from homeroom.plans import (
    attendance_sql,
    audits_sql,
    distortions_sql,
    features_sql,
    households_sql,
    intake_sql,
    ledger_sql,
    outcomes_sql,
    profiles_sql,
    training_sql,
    upkeep_sql,
)
from homeroom.streaming import alerts_sql, head_counts_sql
from homeroom.streaming import attendance_sql as attendance_stream_sql
from homeroom.streaming import incidents_sql as incident_stream_sql

STATEMENTS = {
    "training_features": features_sql.TRAINING_FEATURES,
    "scoring_features": features_sql.SCORING_FEATURES,
    "point_in_time_features": features_sql.POINT_IN_TIME_FEATURES,
    "enrolled_cohort": features_sql.ENROLLED_COHORT,
    "cohort_history": features_sql.COHORT_HISTORY,
    "attendance_rates": features_sql.ATTENDANCE_RATES,
    "latest_status": features_sql.LATEST_STATUS,
    "latest_withdrawal": features_sql.LATEST_WITHDRAWAL,
    "attrition_labels": features_sql.ATTRITION_LABELS,
    "new_scholar_flags": features_sql.NEW_SCHOLAR_FLAGS,
    "first_address": features_sql.FIRST_ADDRESS,
    "commute_buckets": features_sql.COMMUTE_BUCKETS,
    "incident_counts": features_sql.INCIDENT_COUNTS,
    "load_sources": intake_sql.STAGED_COLUMN_COUNTS,
    "validate_sources": intake_sql.SOURCE_FAILURE_COUNTS,
    "backfill_scoring_features": upkeep_sql.WEEKLY_SCORING_FEATURES,
    "merge_current_features": upkeep_sql.CURRENT_FEATURES,
    "upsert_student_days": upkeep_sql.STUDENT_DAYS,
    "status_history": upkeep_sql.STATUS_HISTORY,
    "chronic_absence_by_school": attendance_sql.CHRONIC_ABSENCE_BY_SCHOOL,
    "absence_streaks": attendance_sql.ABSENCE_STREAKS,
    "rolling_attendance_rates": attendance_sql.ROLLING_ATTENDANCE_RATES,
    "absence_around_suspensions": attendance_sql.ABSENCE_AROUND_SUSPENSIONS,
    "school_transfer_flows": attendance_sql.SCHOOL_TRANSFER_FLOWS,
    "incidents_by_school": attendance_sql.INCIDENTS_BY_SCHOOL,
    "run_date_readiness": audits_sql.RUN_DATE_READINESS,
    "cohort_funnel": audits_sql.COHORT_FUNNEL,
    "exit_date_reconciliation": audits_sql.EXIT_DATE_RECONCILIATION,
    "observed_term_dates": audits_sql.OBSERVED_TERM_DATES,
    "missing_attendance_days": audits_sql.MISSING_ATTENDANCE_DAYS,
    "long_commute_reasons": distortions_sql.LONG_COMMUTE_REASONS,
    "repeated_day_effects": distortions_sql.REPEATED_DAY_EFFECTS,
    "attendance_arrival_delays": distortions_sql.ATTENDANCE_ARRIVAL_DELAYS,
    "attrition_rate_rollup": outcomes_sql.ATTRITION_RATE_ROLLUP,
    "attrition_by_feature_level": outcomes_sql.ATTRITION_BY_FEATURE_LEVEL,
    "retention_curves": outcomes_sql.RETENTION_CURVES,
    "year_to_year_progression": outcomes_sql.YEAR_TO_YEAR_PROGRESSION,
    "attendance_before_withdrawal": outcomes_sql.ATTENDANCE_BEFORE_WITHDRAWAL,
    "enrollment_ledger": ledger_sql.ENROLLMENT_LEDGER,
    "household_groups": households_sql.HOUSEHOLD_GROUPS,
    "household_attrition": households_sql.HOUSEHOLD_ATTRITION,
    "feature_drift": profiles_sql.FEATURE_DRIFT,
    "encode_features": training_sql.ENCODED_FEATURES,
    "stream_attendance_rates": attendance_stream_sql.YEAR_TO_DATE_RATES,
    "stream_latest_status": attendance_stream_sql.CURRENT_STATUS,
    "stream_school_daily_attendance": head_counts_sql.DAILY_HEAD_COUNTS,
    "stream_absence_alerts": alerts_sql.ABSENCE_ALERTS,
    "stream_incident_counts": incident_stream_sql.SLIDING_INCIDENT_COUNTS,
    "stream_suspension_absences": incident_stream_sql.ABSENCES_AFTER_SUSPENSIONS,
}
