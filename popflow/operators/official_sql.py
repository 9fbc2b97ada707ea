"""Reference SQL for the official event table and the views built on it."""

from popflow.sources.workbooks_sql import PARSED_SHEETS_CTE

# Title keywords tested in order; sex summed out, a NULL among the summands making the sum NULL.
OFFICIAL_EVENTS_CTE = f"""{PARSED_SHEETS_CTE},
tidy AS (
    SELECT coalesce(mid_year, year_ending_30_june) AS year,
        CASE WHEN contains(lower(table_title), 'population') THEN 'population'
             WHEN contains(lower(table_title), 'births') THEN 'births'
             WHEN contains(lower(table_title), 'deaths') THEN 'deaths'
             WHEN contains(lower(table_title), 'immigration') THEN 'immigrations'
             WHEN contains(lower(table_title), 'emigration') THEN 'emigrations'
             ELSE table_title END AS event,
        age_note_5 AS age, lad_name AS area,
        coalesce(live_births, deaths, population_average_mean_note_3_note_4,
                 combined_emigration_average_mean_note_3_note_4_note9,
                 combined_immigration_average_mean_note_3_note_4_note_9) AS num_people
    FROM parsed
),
all_events AS (
    SELECT year, event, age, area,
        CASE WHEN count(num_people) = count(*) THEN sum(num_people) END AS num_people
    FROM tidy GROUP BY year, event, age, area
),
events AS (SELECT * FROM all_events WHERE area IN (SELECT lad_name FROM area_lookup))"""

OFFICIAL_EVENTS_SQL = f"WITH {OFFICIAL_EVENTS_CTE} SELECT * FROM events"

OFFICIAL_EVENT_TOTALS_SQL = f"""WITH {OFFICIAL_EVENTS_CTE}
SELECT year, event, area, CASE WHEN count(num_people) = count(*) THEN sum(num_people) END AS num_people
FROM events GROUP BY year, event, area"""

OFFICIAL_COMPONENTS_OF_CHANGE_SQL = f"""WITH {OFFICIAL_EVENTS_CTE},
totals AS (
    SELECT area, year, event, count(*) AS n, count(num_people) AS n_known, sum(num_people) AS s
    FROM all_events GROUP BY area, year, event
),
per_year AS (
    SELECT p.area, p.year, CASE WHEN p.n = p.n_known THEN p.s END AS pop_end,
        {", ".join(
            f"CASE WHEN {e}.n IS NULL THEN 0.0 WHEN {e}.n = {e}.n_known THEN {e}.s END AS {e}"
            for e in ("births", "deaths", "immigrations", "emigrations")
        )}
    FROM totals p
    {" ".join(
        f"LEFT JOIN totals {e} ON {e}.area = p.area AND {e}.year = p.year AND {e}.event = '{e}'"
        for e in ("births", "deaths", "immigrations", "emigrations")
    )}
    WHERE p.event = 'population'
)
SELECT e.area, e.year, s.pop_end AS pop_start, e.pop_end, e.births, e.deaths, e.immigrations, e.emigrations,
    e.pop_end - s.pop_end - e.births + e.deaths - e.immigrations + e.emigrations AS residual
FROM per_year e JOIN per_year s ON s.area = e.area AND s.year = e.year - 1"""

POPULATION_PYRAMID_SQL = f"""WITH {PARSED_SHEETS_CTE}
SELECT lad_name, age_note_5 AS age, sex,
    CASE WHEN sex = 'Male' THEN population_average_mean_note_3_note_4
         WHEN sex IS NOT NULL THEN -population_average_mean_note_3_note_4 END AS pop
FROM parsed WHERE mid_year = (SELECT max(mid_year) FROM parsed)"""
