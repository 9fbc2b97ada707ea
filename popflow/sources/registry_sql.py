"""Reference SQL for the curation jobs, run by the tests over views named after the input tables.

Each constant states in plain SQL what the matching Spark job returns; the fragments ending in
``_CTE`` are shared ``WITH`` clauses that the query constants build on.
"""

# Valid rows of the raw feed, then one row per (attribute_period, person_id): latest extraction,
# ties to the smallest practice_code, state_name, birth_date, age, area, NULLs last.
CURATED_SNAPSHOTS_CTE = """
valid AS (
    SELECT * FROM registry_snapshots
    WHERE day(attribute_period) = 1
      AND NOT coalesce(birth_date > attribute_period, false)
      AND NOT coalesce(age < 0 OR age > 125, false)
),
curated AS (
    SELECT attribute_period, person_id, area, practice_code, birth_date, age, state_name, extracted_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY attribute_period, person_id
            ORDER BY extracted_at DESC, practice_code ASC NULLS LAST, state_name ASC NULLS LAST,
                     birth_date ASC NULLS LAST, age ASC NULLS LAST, area ASC NULLS LAST
        ) AS rn
        FROM valid
    ) WHERE rn = 1
)"""

# One row per person: the latest dated registration (earliest date on ties), else the latest one.
CURATED_DEATHS_CTE = """
deaths_ranked AS (
    SELECT person_id, death_date, registered_at,
        row_number() OVER (
            PARTITION BY person_id ORDER BY (death_date IS NULL), registered_at DESC, death_date ASC
        ) AS rn,
        count(*) OVER (PARTITION BY person_id) AS n_registrations,
        max(registered_at) OVER (PARTITION BY person_id) AS latest_registered_at
    FROM registry_deaths
),
deaths AS (
    SELECT person_id, death_date,
        CASE WHEN death_date IS NULL THEN latest_registered_at ELSE registered_at END AS registered_at,
        n_registrations
    FROM deaths_ranked WHERE rn = 1
)"""

# The snapshot feed's submission report, one row per (period, practice_code).
CURATED_STATUS_CTE = """
status AS (
    SELECT DISTINCT period, practice_code, practice_name, status_desc, status_code
    FROM practice_status WHERE dataset = 'Attributes'
)"""

INGEST_REGISTRY_SNAPSHOTS_SQL = f"WITH {CURATED_SNAPSHOTS_CTE} SELECT * FROM curated"

INGEST_DEATHS_SQL = f"""WITH {CURATED_DEATHS_CTE}
SELECT person_id, death_date, registered_at, CAST(n_registrations AS BIGINT) AS n_registrations FROM deaths"""

INGEST_PRACTICE_STATUS_SQL = f"WITH {CURATED_STATUS_CTE} SELECT * FROM status"

PRACTICE_STATUS_CALENDAR_SQL = f"""WITH {CURATED_STATUS_CTE}
SELECT practice_code, status_desc, status_code FROM status WHERE period = DATE '2023-06-01'"""

STATUS_FREQUENCIES_SQL = """
SELECT status_desc, CAST(count(*) AS BIGINT) AS n
FROM practice_status WHERE dataset = 'Attributes' GROUP BY status_desc"""

QUARANTINE_SNAPSHOT_ROWS_SQL = """
SELECT * FROM (
    SELECT *,
        CASE WHEN day(attribute_period) <> 1 THEN 'period_not_month_start'
             WHEN birth_date > attribute_period THEN 'birth_after_period'
             WHEN age < 0 OR age > 125 THEN 'age_out_of_range' END AS reason
    FROM registry_snapshots
) WHERE reason IS NOT NULL"""

PRACTICE_LIST_SIZES_SQL = f"""WITH {CURATED_SNAPSHOTS_CTE}
SELECT attribute_period, practice_code, CAST(count(*) AS BIGINT) AS n_persons
FROM curated GROUP BY attribute_period, practice_code"""
