"""Reference SQL for the combined comparison table and the comparisons built on it, at the default
year (2023) and months (t1 = 2023-06-01, t0 = 2022-06-01), over views named after the input tables.
"""

from popflow.operators.official_sql import OFFICIAL_EVENTS_CTE
from popflow.operators.registry_sql import MIGRANT_RECORDS_CTE, REGISTRY_POPULATION_CTE

# Official, registry and coverage-adjusted registry events for 2023 and the lookup's areas, on one
# age scale, each source summed per (event, age, area, year) with a NULL summand making the sum NULL.
COMBINED_CTE = f"""{OFFICIAL_EVENTS_CTE},
{MIGRANT_RECORDS_CTE},
{REGISTRY_POPULATION_CTE},
registry AS (
    SELECT event, age, area, num_people, 2023 AS year FROM population
    UNION ALL
    SELECT event, age, area, num_people, 2023 AS year FROM event_counts
),
adjusted AS (
    SELECT CASE status WHEN 'emigrant' THEN 'emigrations' ELSE 'immigrations' END AS event,
        age, area, CAST(count(*) AS DOUBLE) AS num_people, 2023 AS year
    FROM records WHERE migrant_data_status <> 'missing' GROUP BY state_name, status, age, area
),
official_aged AS (
    SELECT year, event, CASE WHEN event = 'births' THEN '0' ELSE age END AS age, area, num_people FROM events
),
harmonised AS (
    SELECT year, event, CASE WHEN length(age) = 1 THEN '0' || age ELSE age END AS age, area,
        CAST(num_people AS DOUBLE) AS num_people, 'ONS' AS source
    FROM official_aged
    UNION ALL
    SELECT year, event,
        CASE WHEN age >= 90 THEN '90+' WHEN length(CAST(age AS VARCHAR)) = 1 THEN '0' || CAST(age AS VARCHAR)
             ELSE CAST(age AS VARCHAR) END,
        area, CAST(num_people AS DOUBLE), 'SWD'
    FROM registry
    UNION ALL
    SELECT year, event,
        CASE WHEN age >= 90 THEN '90+' WHEN length(CAST(age AS VARCHAR)) = 1 THEN '0' || CAST(age AS VARCHAR)
             ELSE CAST(age AS VARCHAR) END,
        area, CAST(num_people AS DOUBLE), 'SWD - known missing data excluded'
    FROM adjusted
),
combined AS (
    SELECT CAST(year AS INTEGER) AS year, event, age, area,
        CASE WHEN count(num_people) = count(*) THEN sum(num_people) END AS num_people, source,
        CASE WHEN age = '90+' THEN 90.0 ELSE TRY_CAST(age AS DOUBLE) END AS age_num
    FROM harmonised
    WHERE year = 2023 AND area IN (SELECT lad_name FROM area_lookup)
    GROUP BY year, event, age, area, source
)"""

COMBINE_SOURCES_SQL = f"WITH {COMBINED_CTE} SELECT * FROM combined"

COMPARE_COUNTS_SQL = f"WITH {COMBINED_CTE} SELECT * FROM combined WHERE age_num >= 17 AND event <> 'births'"

# Shares of migrants aged 17 and over; a group with a NULL count or a zero total has NULL shares.
AGE_PROFILE_SQL = f"""WITH {COMBINED_CTE}
SELECT *,
    CASE WHEN count(num_people) OVER g = count(*) OVER g THEN num_people / nullif(sum(num_people) OVER g, 0) END AS prop
FROM combined
WHERE age_num >= 17 AND event IN ('immigrations', 'emigrations')
WINDOW g AS (PARTITION BY area, event, source, year)"""

# Five-year bands of the whole ages, with 0-16 and 17-19 below and 90+ on top.
BAND_TOTALS_SQL = f"""WITH {COMBINED_CTE},
banded AS (
    SELECT *, CASE WHEN age_num IS NULL THEN NULL
                   WHEN floor(age_num) < 17 THEN '0-16'
                   WHEN floor(age_num) < 20 THEN '17-19'
                   WHEN floor(age_num) >= 90 THEN '90+'
                   ELSE CAST(CAST(floor(floor(age_num) / 5) * 5 AS INTEGER) AS VARCHAR) || '-'
                        || CAST(CAST(floor(floor(age_num) / 5) * 5 + 4 AS INTEGER) AS VARCHAR) END AS age_band
    FROM combined
)
SELECT year, event, area, source, age_band,
    CASE WHEN count(num_people) = count(*) THEN sum(num_people) END AS num_people
FROM banded GROUP BY year, event, area, source, age_band"""

AGE_BREAK_LABELS_SQL = f"""WITH {COMBINED_CTE}
SELECT DISTINCT age_num, age FROM combined WHERE age_num IN (10, 17, 20, 30, 40, 50, 60, 70, 80, 90)"""

# Registry over official population for every (area, age) either source has.
POPULATION_COVERAGE_RATIO_SQL = f"""WITH {COMBINED_CTE},
pop AS (SELECT area, age, source, num_people FROM combined WHERE event = 'population' AND source IN ('SWD', 'ONS')),
pop_keys AS (SELECT DISTINCT area, age FROM pop)
SELECT c.area, c.age, s.num_people AS swd, o.num_people AS ons, s.num_people / nullif(o.num_people, 0) AS ratio
FROM pop_keys c
LEFT JOIN pop s ON s.source = 'SWD' AND s.area IS NOT DISTINCT FROM c.area AND s.age IS NOT DISTINCT FROM c.age
LEFT JOIN pop o ON o.source = 'ONS' AND o.area IS NOT DISTINCT FROM c.area AND o.age IS NOT DISTINCT FROM c.age"""

CHURN_RATE_SQL = f"""WITH {COMBINED_CTE},
g AS (
    SELECT area, source, year,
        CASE WHEN count(*) FILTER (WHERE event = 'population') = count(num_people) FILTER (WHERE event = 'population')
             THEN sum(num_people) FILTER (WHERE event = 'population') END AS population,
        CASE WHEN count(*) FILTER (WHERE event IN ('immigrations', 'emigrations'))
                  = count(num_people) FILTER (WHERE event IN ('immigrations', 'emigrations'))
             THEN sum(num_people) FILTER (WHERE event IN ('immigrations', 'emigrations')) END AS gross_migration
    FROM combined WHERE source IN ('ONS', 'SWD') GROUP BY area, source, year
)
SELECT *, gross_migration / nullif(population, 0) AS churn FROM g"""

# Half the summed absolute difference of two sources' shares over the ages either has.
PROFILE_DIVERGENCE_SQL = f"""WITH {COMBINED_CTE},
profile AS (
    SELECT *,
        CASE WHEN count(num_people) OVER g = count(*) OVER g THEN num_people / nullif(sum(num_people) OVER g, 0) END AS prop
    FROM combined
    WHERE age_num >= 17 AND event IN ('immigrations', 'emigrations')
    WINDOW g AS (PARTITION BY area, event, source, year)
),
groups AS (
    SELECT area, event, year, source, count(*) = count(prop) AS complete FROM profile GROUP BY area, event, year, source
),
pairs AS (
    SELECT a.area, a.event, a.year, a.source AS source_a, b.source AS source_b, a.complete AND b.complete AS complete
    FROM groups a JOIN groups b ON a.area = b.area AND a.event = b.event AND a.year = b.year AND a.source < b.source
),
per_age AS (
    SELECT p.area, p.event, p.year, p.source_a, p.source_b, p.complete, r.age,
        sum(CASE WHEN r.source = p.source_a THEN r.prop ELSE -r.prop END) AS diff
    FROM pairs p JOIN profile r
      ON r.area = p.area AND r.event = p.event AND r.year = p.year AND r.source IN (p.source_a, p.source_b)
    GROUP BY p.area, p.event, p.year, p.source_a, p.source_b, p.complete, r.age
)
SELECT area, event, year, source_a, source_b, CASE WHEN complete THEN sum(abs(diff)) / 2 END AS tvd
FROM per_age GROUP BY area, event, year, source_a, source_b, complete"""

# Decade bands of migrants aged 17 and over per group, their shares, labels and stack midpoints.
BAND_PROFILE_CTE = f"""{COMBINED_CTE},
bp_rows AS (
    SELECT *, CASE WHEN floor(age_num) < 30 THEN '17-29' WHEN floor(age_num) >= 90 THEN '90+'
                   ELSE CAST(CAST(floor(floor(age_num) / 10) * 10 AS INTEGER) AS VARCHAR) || '-'
                        || CAST(CAST(floor(floor(age_num) / 10) * 10 + 9 AS INTEGER) AS VARCHAR) END AS age_num_group
    FROM combined WHERE age_num >= 17 AND event IN ('immigrations', 'emigrations')
),
bp_sums AS (
    SELECT year, event, area, age_num_group, source,
        CASE WHEN count(num_people) = count(*) THEN sum(num_people) END AS num_people
    FROM bp_rows GROUP BY year, event, area, age_num_group, source
),
bp_shares AS (
    SELECT *,
        CASE WHEN count(num_people) OVER g = count(*) OVER g THEN num_people / nullif(sum(num_people) OVER g, 0) END AS prop
    FROM bp_sums
    WINDOW g AS (PARTITION BY year, event, area, source)
),
band_profile AS (
    SELECT year, event, area, age_num_group, source, num_people, prop,
        CASE WHEN prop >= 0.05 THEN regexp_replace(printf('%.1f', round_even(prop * 100, 1)), '\\.0$', '') || '%' END
            AS prop_label,
        coalesce(sum(prop) OVER (
            PARTITION BY year, event, area, source
            ORDER BY CAST(regexp_extract(age_num_group, '^(\\d+)', 1) AS INTEGER)
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + prop / 2 AS stack_mid
    FROM bp_shares
)"""

BAND_PROFILE_SQL = f"WITH {BAND_PROFILE_CTE} SELECT * FROM band_profile"

# Emigrations first, then area and source by code point, largest share first.
ORDERED_BAND_PROFILE_SQL = f"""WITH {BAND_PROFILE_CTE}
SELECT CAST(row_number() OVER (ORDER BY
        CASE event WHEN 'emigrations' THEN 0 WHEN 'immigrations' THEN 1 ELSE 2 END, event ASC NULLS LAST,
        area ASC NULLS LAST, source ASC NULLS LAST, prop DESC NULLS LAST, age_num_group ASC NULLS LAST,
        year ASC NULLS LAST) AS INTEGER) AS position,
    year, event, area, age_num_group, source, num_people, prop, prop_label, stack_mid
FROM band_profile"""
