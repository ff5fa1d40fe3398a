"""DuckDB reference query for testing the feature drift job with default arguments."""

from homeroom.plans.outcomes_sql import FEATURE_LEVELS

FEATURE_DRIFT = f"""
    WITH counts AS (
        SELECT feature, feature_value,
            count(*) FILTER (school_year = '2022-2023') AS training_students,
            count(*) FILTER (school_year = '2023-2024') AS scoring_students
        FROM {FEATURE_LEVELS} GROUP BY feature, feature_value
    ),
    shares AS (
        SELECT *, (training_students + 0.5) / sum(training_students + 0.5) OVER levels AS p,
            (scoring_students + 0.5) / sum(scoring_students + 0.5) OVER levels AS q
        FROM counts WINDOW levels AS (PARTITION BY feature)
    )
    SELECT * EXCLUDE (p, q), (q - p) * ln(q / p) AS psi_term,
        sum(psi_term) OVER (PARTITION BY feature) AS feature_psi
    FROM shares
"""
