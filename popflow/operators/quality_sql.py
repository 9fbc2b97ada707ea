"""Reference SQL for the data-quality jobs."""

from popflow.sources.registry_sql import CURATED_SNAPSHOTS_CTE, CURATED_STATUS_CTE

REGISTRY_QUALITY_REPORT_SQL = """
WITH per_month AS (
    SELECT attribute_period, count(*) AS n_rows, count(DISTINCT person_id) AS n_persons,
        count(*) FILTER (WHERE extracted_at > CAST(attribute_period AS TIMESTAMP) + INTERVAL 31 DAY) AS n_late,
        count(*) FILTER (WHERE practice_code IS NULL) AS n_null_practice,
        count(*) FILTER (WHERE birth_date IS NULL) AS n_null_birth_date,
        count(*) FILTER (WHERE age IS NULL) AS n_null_age,
        count(*) FILTER (WHERE state_name IS NULL) AS n_null_state
    FROM registry_snapshots GROUP BY attribute_period
),
distinct_rows AS (
    SELECT attribute_period, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM registry_snapshots)
    GROUP BY attribute_period
)
SELECT p.attribute_period, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_persons AS BIGINT) AS n_persons,
    CAST(n_rows - n_distinct AS BIGINT) AS n_exact_repeats, CAST(n_distinct - n_persons AS BIGINT) AS n_superseded,
    CAST(n_late AS BIGINT) AS n_late, CAST(n_null_practice AS BIGINT) AS n_null_practice,
    CAST(n_null_birth_date AS BIGINT) AS n_null_birth_date, CAST(n_null_age AS BIGINT) AS n_null_age,
    CAST(n_null_state AS BIGINT) AS n_null_state
FROM per_month p JOIN distinct_rows d ON d.attribute_period = p.attribute_period"""

REGISTRATION_SPELLS_SQL = f"""WITH {CURATED_SNAPSHOTS_CTE},
runs AS (
    SELECT person_id, attribute_period,
        year(attribute_period) * 12 + month(attribute_period)
            - row_number() OVER (PARTITION BY person_id ORDER BY attribute_period) AS run
    FROM (SELECT DISTINCT person_id, attribute_period FROM curated)
),
spells AS (
    SELECT person_id, run, min(attribute_period) AS first_period, max(attribute_period) AS last_period,
        count(*) AS n_months
    FROM runs GROUP BY person_id, run
)
SELECT person_id, CAST(row_number() OVER (PARTITION BY person_id ORDER BY first_period) AS INTEGER) AS spell_no,
    first_period, last_period, CAST(n_months AS INTEGER) AS n_months
FROM spells"""

RECOVERED_ABSENCES_SQL = f"""WITH {CURATED_SNAPSHOTS_CTE},
{CURATED_STATUS_CTE},
gaps AS (
    SELECT a.person_id, CAST(a.attribute_period + INTERVAL 1 MONTH AS DATE) AS attribute_period,
        a.practice_code, a.area
    FROM curated a JOIN curated c
      ON c.person_id = a.person_id AND c.practice_code = a.practice_code
     AND c.attribute_period = CAST(a.attribute_period + INTERVAL 2 MONTH AS DATE)
)
SELECT g.person_id, g.attribute_period, g.practice_code, g.area, s.status_desc
FROM gaps g JOIN status s ON s.practice_code = g.practice_code AND s.period = g.attribute_period
WHERE s.status_desc IN ('Missing', 'Closed')
  AND NOT EXISTS (SELECT 1 FROM curated m WHERE m.person_id = g.person_id AND m.attribute_period = g.attribute_period)"""

UNREPORTED_PRACTICE_MONTHS_SQL = f"""WITH {CURATED_SNAPSHOTS_CTE},
{CURATED_STATUS_CTE},
counts AS (
    SELECT practice_code, attribute_period, count(*) AS n FROM curated
    WHERE practice_code IS NOT NULL GROUP BY ALL
),
periods AS (SELECT DISTINCT attribute_period FROM curated),
bounds AS (
    SELECT (SELECT attribute_period FROM periods ORDER BY attribute_period LIMIT 1 OFFSET 1) AS first_m,
        (SELECT max(attribute_period) FROM periods) AS last_m
),
practices AS (SELECT practice_code, max(attribute_period) AS last_seen FROM counts GROUP BY practice_code),
months AS (
    SELECT CAST(m AS DATE) AS attribute_period
    FROM bounds, range(CAST(first_m AS TIMESTAMP), CAST(last_m AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)
),
cand AS (
    SELECT p.practice_code, m.attribute_period, coalesce(c.n, 0) AS n_rows, coalesce(pv.n, 0) AS n_prev_rows,
        p.last_seen
    FROM practices p CROSS JOIN months m
    LEFT JOIN counts c ON c.practice_code = p.practice_code AND c.attribute_period = m.attribute_period
    LEFT JOIN counts pv ON pv.practice_code = p.practice_code
                       AND pv.attribute_period = CAST(m.attribute_period - INTERVAL 1 MONTH AS DATE)
)
SELECT c.practice_code, c.attribute_period, CAST(n_rows AS BIGINT) AS n_rows,
    CAST(n_prev_rows AS BIGINT) AS n_prev_rows, s.status_desc
FROM cand c LEFT JOIN status s ON s.practice_code = c.practice_code AND s.period = c.attribute_period
WHERE n_prev_rows >= 20 AND n_rows < n_prev_rows * 0.5 AND last_seen > c.attribute_period"""
