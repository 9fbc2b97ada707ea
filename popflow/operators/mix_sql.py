"""Reference SQL for the segment mix of registry migrants and the blended profile built on it, at the
default year and months (t1 = 2023-06-01, t0 = 2022-06-01), over views named after the input tables.
"""

from popflow.operators.compare_sql import BAND_PROFILE_CTE
from popflow.operators.registry_sql import PERSON_MOVEMENTS_CTE

# Bands 17-29, then decades to 80-89, then 90+; each segment's share of its band. Needs event_counts.
STATE_SHARES_CTE = """ss_banded AS (
    SELECT area, event,
        CASE WHEN age < 30 THEN '17-29' WHEN age >= 90 THEN '90+'
             ELSE CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR) || '-'
                  || CAST(CAST(floor(age / 10) * 10 + 9 AS INTEGER) AS VARCHAR) END AS age_band,
        state_name, num_people
    FROM event_counts WHERE event IN ('immigrations', 'emigrations') AND age >= 17
),
ss_groups AS (SELECT area, event, age_band, state_name, sum(num_people) AS n_people FROM ss_banded GROUP BY ALL),
state_shares AS (
    SELECT *, n_people / nullif(sum(n_people) OVER (PARTITION BY area, event, age_band), 0) AS share FROM ss_groups
)"""

STATE_SHARE_BY_BAND_SQL = f"WITH {PERSON_MOVEMENTS_CTE}, {STATE_SHARES_CTE} SELECT * FROM state_shares"

# Official band counts split by the registry's segment shares in the same band.
BLENDED_MIGRATION_PROFILE_SQL = f"""WITH {BAND_PROFILE_CTE},
{STATE_SHARES_CTE},
blend AS (
    SELECT b.area, b.event, b.age_num_group AS age_band, s.state_name, b.num_people * s.share AS num_people
    FROM band_profile b
    JOIN state_shares s ON s.area = b.area AND s.event = b.event AND s.age_band = b.age_num_group
    WHERE b.source = 'ONS'
)
SELECT *,
    CASE WHEN count(num_people) OVER w = count(*) OVER w THEN num_people / nullif(sum(num_people) OVER w, 0) END AS prop
FROM blend WINDOW w AS (PARTITION BY area, event)"""
