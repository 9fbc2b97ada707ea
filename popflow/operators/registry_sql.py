"""Reference SQL for the registry movement, count and coverage jobs at their default months
(t1 = 2023-06-01, t0 = 2022-06-01), over views named after the input tables.
"""

from popflow.sources.registry_sql import CURATED_DEATHS_CTE, CURATED_SNAPSHOTS_CTE, CURATED_STATUS_CTE

# Every person in every area at t0 or t1, classified; age and segment from t1 when there.
PERSON_MOVEMENTS_CTE = f"""{CURATED_SNAPSHOTS_CTE},
{CURATED_DEATHS_CTE},
s0 AS (SELECT * FROM curated WHERE attribute_period = DATE '2022-06-01'),
s1 AS (SELECT * FROM curated WHERE attribute_period = DATE '2023-06-01'),
pm AS (
    SELECT a.person_id, a.area,
        CASE WHEN b.person_id IS NOT NULL THEN 'stayer'
             WHEN d.death_date > DATE '2022-06-01' AND d.death_date <= DATE '2023-06-01' THEN 'death'
             ELSE 'emigrant' END AS status,
        CASE WHEN b.person_id IS NOT NULL THEN b.state_name ELSE a.state_name END AS state_name,
        CASE WHEN b.person_id IS NOT NULL THEN b.age ELSE a.age END AS age
    FROM s0 a
    LEFT JOIN s1 b ON a.person_id = b.person_id AND a.area = b.area
    LEFT JOIN deaths d ON d.person_id = a.person_id
    UNION ALL
    SELECT b.person_id, b.area,
        CASE WHEN b.birth_date > DATE '2022-06-01' AND b.birth_date <= DATE '2023-06-01' THEN 'birth'
             ELSE 'immigrant' END,
        b.state_name, b.age
    FROM s1 b
    WHERE NOT EXISTS (SELECT 1 FROM s0 a WHERE a.person_id = b.person_id AND a.area = b.area)
),
event_counts AS (
    SELECT CASE status WHEN 'birth' THEN 'births' WHEN 'death' THEN 'deaths'
                       WHEN 'immigrant' THEN 'immigrations' WHEN 'emigrant' THEN 'emigrations' END AS event,
        state_name, age, area, CAST(count(*) AS DOUBLE) AS num_people
    FROM pm WHERE status <> 'stayer' GROUP BY ALL
)"""

PERSON_MOVEMENTS_SQL = f"WITH {PERSON_MOVEMENTS_CTE} SELECT person_id, area, status, state_name, age FROM pm"

REGISTRY_EVENT_COUNTS_SQL = f"WITH {PERSON_MOVEMENTS_CTE} SELECT * FROM event_counts"

EVENTS_BY_AGE_SQL = f"""WITH {PERSON_MOVEMENTS_CTE}
SELECT area, event, age, sum(num_people) AS num_people FROM event_counts GROUP BY area, event, age"""

NET_MIGRATION_SQL = f"""WITH {PERSON_MOVEMENTS_CTE}
SELECT 'net_migrations' AS event, state_name, age, area,
    sum(CASE WHEN event = 'immigrations' THEN num_people ELSE -num_people END) AS num_people
FROM event_counts WHERE event IN ('immigrations', 'emigrations') GROUP BY state_name, age, area"""

EVENT_PROPORTIONS_SQL = f"""WITH {PERSON_MOVEMENTS_CTE}
SELECT event, state_name, age, area, num_people,
    num_people / nullif(sum(num_people) OVER (PARTITION BY area, event), 0) AS prop
FROM event_counts"""

# Counts at t1 completed to every combination of observed segment, age and area.
REGISTRY_POPULATION_CTE = """pc AS (
    SELECT state_name, age, area, count(*) AS n FROM curated
    WHERE attribute_period = DATE '2023-06-01' GROUP BY ALL
),
grid AS (
    SELECT s.state_name, a.age, r.area
    FROM (SELECT DISTINCT state_name FROM pc) s,
         (SELECT DISTINCT age FROM pc) a,
         (SELECT DISTINCT area FROM pc) r
),
population AS (
    SELECT 'population' AS event, g.state_name, g.age, g.area, CAST(coalesce(pc.n, 0) AS DOUBLE) AS num_people
    FROM grid g LEFT JOIN pc
      ON g.state_name IS NOT DISTINCT FROM pc.state_name AND g.age IS NOT DISTINCT FROM pc.age AND g.area = pc.area
)"""

REGISTRY_POPULATION_SQL = f"WITH {CURATED_SNAPSHOTS_CTE}, {REGISTRY_POPULATION_CTE} SELECT * FROM population"

SORTED_POPULATION_SQL = f"""WITH {CURATED_SNAPSHOTS_CTE}, {REGISTRY_POPULATION_CTE}
SELECT CAST(row_number() OVER (ORDER BY area ASC NULLS LAST, age ASC NULLS LAST, state_name ASC NULLS LAST) AS INTEGER)
        AS position,
    event, state_name, age, area, num_people
FROM population"""

# The population at t1 stacked with the flows since t0, all in the year of t1.
REGISTRY_EVENTS_CTE = f"""{PERSON_MOVEMENTS_CTE},
{REGISTRY_POPULATION_CTE},
registry_events AS (
    SELECT event, state_name, age, num_people, area, 2023 AS year FROM population
    UNION ALL
    SELECT event, state_name, age, num_people, area, 2023 AS year FROM event_counts
)"""

REGISTRY_EVENTS_SQL = f"WITH {REGISTRY_EVENTS_CTE} SELECT * FROM registry_events"

REGISTRY_BALANCE_CHECK_SQL = f"""WITH {PERSON_MOVEMENTS_CTE},
pops AS (
    SELECT area,
        count(*) FILTER (WHERE attribute_period = DATE '2022-06-01') AS pop_t0,
        count(*) FILTER (WHERE attribute_period = DATE '2023-06-01') AS pop_t1
    FROM curated WHERE attribute_period IN (DATE '2022-06-01', DATE '2023-06-01') GROUP BY area
),
flows AS (
    SELECT area,
        count(*) FILTER (WHERE status = 'birth') AS births,
        count(*) FILTER (WHERE status = 'death') AS deaths,
        count(*) FILTER (WHERE status = 'immigrant') AS immigrations,
        count(*) FILTER (WHERE status = 'emigrant') AS emigrations
    FROM pm GROUP BY area
),
j AS (
    SELECT coalesce(p.area, f.area) AS area,
        CAST(coalesce(pop_t0, 0) AS BIGINT) AS pop_t0, CAST(coalesce(pop_t1, 0) AS BIGINT) AS pop_t1,
        CAST(coalesce(births, 0) AS BIGINT) AS births, CAST(coalesce(deaths, 0) AS BIGINT) AS deaths,
        CAST(coalesce(immigrations, 0) AS BIGINT) AS immigrations,
        CAST(coalesce(emigrations, 0) AS BIGINT) AS emigrations
    FROM pops p FULL OUTER JOIN flows f ON p.area = f.area
)
SELECT *, pop_t1 - pop_t0 - births - immigrations + deaths + emigrations AS residual FROM j"""

MIGRANT_RECORDS_CTE = f"""{PERSON_MOVEMENTS_CTE},
{CURATED_STATUS_CTE},
records AS (
    SELECT m.person_id, m.area, m.status, m.state_name, m.age,
        a.practice_code AS emigrant_practice_code, se.status_desc AS emigrant_status_desc,
        se.status_code AS emigrant_status_code,
        b.practice_code AS immigrant_practice_code, si.status_desc AS immigrant_status_desc,
        si.status_code AS immigrant_status_code,
        CASE WHEN (m.status = 'immigrant' AND si.status_desc IN ('Closed', 'Missing'))
               OR (m.status = 'emigrant' AND se.status_desc IN ('Closed', 'Missing'))
             THEN 'missing' ELSE 'complete' END AS migrant_data_status
    FROM pm m
    LEFT JOIN s0 a ON a.person_id = m.person_id
    LEFT JOIN s1 b ON b.person_id = m.person_id
    LEFT JOIN status se ON se.practice_code = a.practice_code AND se.period = DATE '2023-06-01'
    LEFT JOIN status si ON si.practice_code = b.practice_code AND si.period = DATE '2022-06-01'
    WHERE m.status IN ('immigrant', 'emigrant') AND m.age >= 17
)"""

MIGRANT_RECORDS_SQL = f"WITH {MIGRANT_RECORDS_CTE} SELECT * FROM records"

ADJUSTED_MIGRATIONS_SQL = f"""WITH {MIGRANT_RECORDS_CTE}
SELECT CASE status WHEN 'emigrant' THEN 'emigrations' ELSE 'immigrations' END AS event,
    state_name, age, area, CAST(count(*) AS BIGINT) AS num_people, 2023 AS year,
    'removing known missing GP practices' AS method
FROM records WHERE migrant_data_status <> 'missing' GROUP BY state_name, status, age, area"""

COVERAGE_SUMMARY_SQL = f"""WITH {MIGRANT_RECORDS_CTE}
SELECT area, status,
    CAST(count(*) FILTER (WHERE migrant_data_status = 'complete') AS BIGINT) AS n_complete,
    CAST(count(*) FILTER (WHERE migrant_data_status = 'missing') AS BIGINT) AS n_missing,
    count(*) FILTER (WHERE migrant_data_status = 'missing') / count(*) AS share_missing
FROM records GROUP BY area, status"""

FALSE_MIGRANTS_BY_PRACTICE_SQL = f"""WITH {MIGRANT_RECORDS_CTE}
SELECT area, status,
    CASE WHEN status = 'emigrant' THEN emigrant_practice_code ELSE immigrant_practice_code END AS practice_code,
    CASE WHEN status = 'emigrant' THEN emigrant_status_desc ELSE immigrant_status_desc END AS status_desc,
    CAST(count(*) AS BIGINT) AS n_people
FROM records WHERE migrant_data_status = 'missing' GROUP BY ALL"""

PAIRED_CTE = f"""{CURATED_SNAPSHOTS_CTE},
s0 AS (SELECT * FROM curated WHERE attribute_period = DATE '2022-06-01'),
s1 AS (SELECT * FROM curated WHERE attribute_period = DATE '2023-06-01'),
both_months AS (
    SELECT a.area AS area0, b.area AS area1, a.state_name AS state0, b.state_name AS state1,
        a.practice_code AS practice0, b.practice_code AS practice1
    FROM s0 a JOIN s1 b ON a.person_id = b.person_id
)"""

STATE_TRANSITIONS_SQL = f"""WITH {PAIRED_CTE},
g AS (
    SELECT area1 AS area, state0 AS state_t0, state1 AS state_t1, count(*) AS n_people
    FROM both_months GROUP BY ALL
)
SELECT area, state_t0, state_t1, CAST(n_people AS BIGINT) AS n_people,
    n_people / sum(n_people) OVER (PARTITION BY area, state_t0) AS share
FROM g"""

REGISTRY_INTERNAL_MOVES_SQL = f"""WITH {PAIRED_CTE}
SELECT area0 AS from_area, area1 AS to_area, CAST(count(*) AS BIGINT) AS n_people
FROM both_months WHERE area0 <> area1 GROUP BY ALL"""

PRACTICE_TRANSFERS_SQL = f"""WITH {PAIRED_CTE}
SELECT area0 AS from_area, practice0 AS from_practice, area1 AS to_area, practice1 AS to_practice,
    CAST(count(*) AS BIGINT) AS n_people
FROM both_months WHERE practice0 <> practice1 GROUP BY ALL"""

# Every month t1 whose month a year earlier also has curated rows.
MONTHLY_MIGRATION_SERIES_SQL = f"""WITH {CURATED_SNAPSHOTS_CTE},
{CURATED_DEATHS_CTE},
months AS (SELECT DISTINCT attribute_period AS t1 FROM curated),
targets AS (SELECT t1, CAST(t1 - INTERVAL 12 MONTH AS DATE) AS t0 FROM months
            WHERE CAST(t1 - INTERVAL 12 MONTH AS DATE) IN (SELECT t1 FROM months)),
pm AS (
    SELECT t.t1, a.area,
        CASE WHEN b.person_id IS NOT NULL THEN 'stayer'
             WHEN d.death_date > t.t0 AND d.death_date <= t.t1 THEN 'death' ELSE 'emigrant' END AS status
    FROM targets t JOIN curated a ON a.attribute_period = t.t0
    LEFT JOIN curated b ON b.attribute_period = t.t1 AND b.person_id = a.person_id AND b.area = a.area
    LEFT JOIN deaths d ON d.person_id = a.person_id
    UNION ALL
    SELECT t.t1, b.area,
        CASE WHEN b.birth_date > t.t0 AND b.birth_date <= t.t1 THEN 'birth' ELSE 'immigrant' END
    FROM targets t JOIN curated b ON b.attribute_period = t.t1
    WHERE NOT EXISTS (SELECT 1 FROM curated a WHERE a.attribute_period = t.t0
                      AND a.person_id = b.person_id AND a.area = b.area)
)
SELECT t1, area,
    CASE status WHEN 'birth' THEN 'births' WHEN 'death' THEN 'deaths'
                WHEN 'immigrant' THEN 'immigrations' WHEN 'emigrant' THEN 'emigrations' END AS event,
    CAST(count(*) AS BIGINT) AS num_people
FROM pm WHERE status <> 'stayer' GROUP BY ALL"""

# For every comparable month: migrants aged 17 and over, and those whose practice reported in the
# opposite month (an emigrant's t0 practice at t1, an immigrant's t1 practice at t0).
MONTHLY_ADJUSTED_SERIES_SQL = f"""WITH {CURATED_SNAPSHOTS_CTE},
{CURATED_DEATHS_CTE},
{CURATED_STATUS_CTE},
months AS (SELECT DISTINCT attribute_period AS t1 FROM curated),
targets AS (SELECT t1, CAST(t1 - INTERVAL 12 MONTH AS DATE) AS t0 FROM months
            WHERE CAST(t1 - INTERVAL 12 MONTH AS DATE) IN (SELECT t1 FROM months)),
migrants AS (
    SELECT t.t1, a.area, 'emigrations' AS event, a.age, a.practice_code AS practice, t.t1 AS status_period
    FROM targets t JOIN curated a ON a.attribute_period = t.t0
    LEFT JOIN curated b ON b.attribute_period = t.t1 AND b.person_id = a.person_id AND b.area = a.area
    LEFT JOIN deaths d ON d.person_id = a.person_id
    WHERE b.person_id IS NULL AND NOT coalesce(d.death_date > t.t0 AND d.death_date <= t.t1, false)
    UNION ALL
    SELECT t.t1, b.area, 'immigrations', b.age, b.practice_code, t.t0
    FROM targets t JOIN curated b ON b.attribute_period = t.t1
    WHERE NOT EXISTS (SELECT 1 FROM curated a WHERE a.attribute_period = t.t0
                      AND a.person_id = b.person_id AND a.area = b.area)
      AND NOT coalesce(b.birth_date > t.t0 AND b.birth_date <= t.t1, false)
),
flagged AS (
    SELECT m.t1, m.area, m.event, coalesce(s.status_desc IN ('Closed', 'Missing'), false) AS missing
    FROM migrants m LEFT JOIN status s ON s.practice_code = m.practice AND s.period = m.status_period
    WHERE m.age >= 17
)
SELECT t1, area, event, CAST(count(*) AS BIGINT) AS num_raw,
    CAST(count(*) FILTER (WHERE NOT missing) AS BIGINT) AS num_adjusted
FROM flagged GROUP BY t1, area, event"""
