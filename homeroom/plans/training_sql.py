"""DuckDB reference query for the encoding job's default output, used in tests."""

from homeroom.plans.features_sql import FEATURE_CTES

ENCODED_FEATURES = f"""{FEATURE_CTES},
    training AS (FROM features WHERE school_year = '2022-2023'),
    grades AS (
        SELECT DISTINCT scholar_grade, dense_rank() OVER (ORDER BY scholar_grade) - 1 AS code
        FROM training
    ),
    schools AS (
        SELECT DISTINCT school_name, dense_rank() OVER (ORDER BY school_name) - 1 AS code
        FROM training WHERE school_name IS NOT NULL
    )
    SELECT if(school_year = '2022-2023', 'training', 'scoring') AS dataset, sa_scholar_id,
        new_scholar::INT AS new_scholar,
        coalesce(grades.code, (SELECT count(*) FROM grades))::INT AS scholar_grade,
        gender_female::INT AS gender_female,
        coalesce(ell_status::INT, -1) AS ell_status, coalesce(sped_status::INT, -1) AS sped_status,
        tardy_percent, absent_percent, total_rep, total_sus, commute,
        coalesce(schools.code, (SELECT count(*) FROM schools))::INT AS school_name,
        if(school_year = '2022-2023', attrited::INT, NULL) AS label
    FROM features LEFT JOIN grades USING (scholar_grade) LEFT JOIN schools USING (school_name)
"""
