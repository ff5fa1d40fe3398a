"""DuckDB reference queries for testing the household jobs with default arguments."""

from string import ascii_lowercase, ascii_uppercase

from homeroom.plans.features_sql import TRAINING_FEATURES

HOUSEHOLD_GROUPS = rf"""
    WITH RECURSIVE residents AS (
        SELECT DISTINCT sa_scholar_id, translate(
            trim(regexp_replace(address, '[ \t\r\n]+', ' ', 'g'), ' '),
            '{ascii_uppercase}', '{ascii_lowercase}'
        ) AS address
        FROM contacts WHERE sa_scholar_id IS NOT NULL
    ),
    homes AS (
        FROM residents WHERE address NOT IN ('', 'unknown')
        QUALIFY count(*) OVER (PARTITION BY address) <= 12
    ),
    reach (sa_scholar_id, relative) AS (
        SELECT DISTINCT sa_scholar_id, sa_scholar_id FROM residents
        UNION
        SELECT reach.sa_scholar_id, b.sa_scholar_id
        FROM reach JOIN homes a ON a.sa_scholar_id = relative JOIN homes b ON b.address = a.address
    )
    SELECT sa_scholar_id, min(relative) AS household_id, count(*) AS household_size
    FROM reach GROUP BY ALL
"""

HOUSEHOLD_ATTRITION = f"""
    SELECT members, count(*) AS households, count(*) FILTER (gone = members) AS all_left,
        count(*) FILTER (gone NOT IN (0, members)) AS some_left,
        count(*) FILTER (gone = 0) AS none_left, sum(gone)::BIGINT AS leavers,
        sum(gone) / sum(members) AS attrition_rate
    FROM (
        SELECT count(*) AS members, count(*) FILTER (attrited) AS gone
        FROM ({TRAINING_FEATURES}) LEFT JOIN ({HOUSEHOLD_GROUPS}) USING (sa_scholar_id)
        GROUP BY coalesce(household_id, sa_scholar_id)
    ) GROUP BY members
"""
