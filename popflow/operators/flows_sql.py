"""Reference SQL for the internal-move jobs over ``od_moves`` and ``area_lookup``."""

from popflow.operators.registry_sql import PAIRED_CTE

# Long rows of every matrix row, NULL cells kept, with the focus collapse applied.
LONG_FLOWS_CTE = """
cells AS (
    SELECT outla, inla, sex, age_group, count
    FROM od_moves UNPIVOT INCLUDE NULLS (count FOR age_group IN (COLUMNS('^age_[0-9]+$')))
),
collapsed AS (
    SELECT CASE WHEN outla IN (SELECT lad_code FROM area_lookup) THEN outla ELSE 'Other Internal' END AS outla_group,
        CASE WHEN inla IN (SELECT lad_code FROM area_lookup) THEN inla ELSE 'Other Internal' END AS inla_group,
        age_group, count
    FROM cells
    WHERE outla IN (SELECT lad_code FROM area_lookup) OR inla IN (SELECT lad_code FROM area_lookup)
),
long_flows AS (
    SELECT outla_group, inla_group, age_group,
        CASE WHEN count(count) = count(*) THEN sum(count) END AS count
    FROM collapsed GROUP BY ALL
),
totals AS (
    SELECT outla_group, inla_group, CASE WHEN count(count) = count(*) THEN sum(count) END AS count
    FROM long_flows GROUP BY ALL
),
named AS (
    SELECT t.*, coalesce(o.lad_name, 'z Other England&Wales LA') AS outla_name,
        coalesce(i.lad_name, 'z Other England&Wales LA') AS inla_name
    FROM totals t
    LEFT JOIN area_lookup o ON o.lad_code = t.outla_group
    LEFT JOIN area_lookup i ON i.lad_code = t.inla_group
)"""

OD_LONG_FLOWS_SQL = f"WITH {LONG_FLOWS_CTE} SELECT * FROM long_flows"

FLOW_SHARES_SQL = f"""WITH {LONG_FLOWS_CTE},
shares AS (
    SELECT *, count / nullif(
        CASE WHEN count(count) OVER w = count(*) OVER w THEN sum(count) OVER w END, 0) AS prop_out
    FROM named WINDOW w AS (PARTITION BY outla_group)
)
SELECT outla_group, inla_group, count, outla_name, inla_name, prop_out,
    CASE WHEN prop_out IS NOT NULL THEN format('{{:.1f}}%', round_even(100 * prop_out, 1)) END AS label,
    coalesce(sum(prop_out) OVER (PARTITION BY outla_group ORDER BY inla_name DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + prop_out / 2 AS stack_mid
FROM shares"""

FLOW_COUNTS_SQL = f"""WITH {LONG_FLOWS_CTE}
SELECT outla_group, inla_group, count, outla_name, inla_name,
    CASE WHEN count IS NOT NULL THEN format('{{:,}}', CAST(round_even(count, -2) AS BIGINT)) END AS label,
    coalesce(sum(count) OVER (PARTITION BY outla_group ORDER BY inla_name DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + count / 2 AS stack_mid
FROM named"""

FLOW_BAND_PROFILE_SQL = f"""WITH {LONG_FLOWS_CTE},
banded AS (
    SELECT outla_group, inla_group, count,
        CASE WHEN k < 17 THEN '0-16' WHEN k < 30 THEN '17-29' WHEN k >= 90 THEN '90+'
             ELSE CAST(k // 10 * 10 AS VARCHAR) || '-' || CAST(k // 10 * 10 + 9 AS VARCHAR) END AS age_band
    FROM (SELECT *, CAST(substr(age_group, 5) AS INTEGER) AS k FROM long_flows)
),
bands AS (
    SELECT outla_group, inla_group, age_band, CASE WHEN count(count) = count(*) THEN sum(count) END AS count
    FROM banded GROUP BY ALL
)
SELECT *, count / nullif(
    CASE WHEN count(count) OVER w = count(*) OVER w THEN sum(count) OVER w END, 0) AS share
FROM bands WINDOW w AS (PARTITION BY outla_group, inla_group)"""

# Every matrix row's total over its age cells, NULL if a cell is NULL.
ROW_MOVES_CTE = """
cells AS (
    SELECT outla, inla, sex, age_group, count
    FROM od_moves UNPIVOT INCLUDE NULLS (count FOR age_group IN (COLUMNS('^age_[0-9]+$')))
),
row_moves AS (
    SELECT outla, inla, sex, CASE WHEN count(count) = count(*) THEN sum(count) END AS moves
    FROM cells GROUP BY outla, inla, sex
)"""

INTERNAL_MIGRATION_TOTALS_SQL = f"""WITH {ROW_MOVES_CTE},
sides AS (
    SELECT outla AS area_code, false AS inbound, moves FROM row_moves
    UNION ALL SELECT inla, true, moves FROM row_moves
),
g AS (
    SELECT area_code,
        CASE WHEN count(*) FILTER (WHERE inbound) = 0 THEN 0.0
             WHEN count(*) FILTER (WHERE inbound) = count(moves) FILTER (WHERE inbound)
             THEN sum(moves) FILTER (WHERE inbound) END AS inflow,
        CASE WHEN count(*) FILTER (WHERE NOT inbound) = 0 THEN 0.0
             WHEN count(*) FILTER (WHERE NOT inbound) = count(moves) FILTER (WHERE NOT inbound)
             THEN sum(moves) FILTER (WHERE NOT inbound) END AS outflow
    FROM sides GROUP BY area_code
)
SELECT area_code, inflow, outflow, inflow - outflow AS net FROM g"""

TOP_DESTINATIONS_SQL = f"""WITH {ROW_MOVES_CTE},
pairs AS (
    SELECT outla, inla, CASE WHEN count(moves) = count(*) THEN sum(moves) END AS moves
    FROM row_moves GROUP BY outla, inla
)
SELECT outla, CAST(rank AS INTEGER) AS rank, inla, moves FROM (
    SELECT *, row_number() OVER (PARTITION BY outla ORDER BY moves DESC, inla ASC) AS rank
    FROM pairs WHERE moves IS NOT NULL
) WHERE rank <= 5"""

FOCUS_NET_FLOWS_SQL = f"""WITH {ROW_MOVES_CTE},
focus AS (SELECT DISTINCT lad_code AS code FROM area_lookup),
collapsed AS (
    SELECT CASE WHEN outla IN (SELECT code FROM focus) THEN outla ELSE 'Other Internal' END AS from_code,
        CASE WHEN inla IN (SELECT code FROM focus) THEN inla ELSE 'Other Internal' END AS to_code, moves
    FROM row_moves
    WHERE outla IN (SELECT code FROM focus) OR inla IN (SELECT code FROM focus)
),
flows AS (
    SELECT from_code, to_code, CASE WHEN count(moves) = count(*) THEN sum(moves) END AS moves
    FROM collapsed GROUP BY ALL
),
pairs AS (
    SELECT a.code AS area_a, b.code AS area_b FROM focus a JOIN focus b ON a.code < b.code
    UNION ALL SELECT code, 'Other Internal' FROM focus
),
j AS (
    SELECT p.area_a, p.area_b,
        CASE WHEN ab.from_code IS NULL THEN 0.0 ELSE ab.moves END AS a_to_b,
        CASE WHEN ba.from_code IS NULL THEN 0.0 ELSE ba.moves END AS b_to_a
    FROM pairs p
    LEFT JOIN flows ab ON ab.from_code = p.area_a AND ab.to_code = p.area_b
    LEFT JOIN flows ba ON ba.from_code = p.area_b AND ba.to_code = p.area_a
)
SELECT *, a_to_b - b_to_a AS net_a_to_b FROM j"""

VALIDATE_OD_MOVES_SQL = """
WITH cells AS (
    SELECT rid, outla, inla, sex, age_group, count
    FROM (SELECT row_number() OVER () AS rid, * FROM od_moves)
    UNPIVOT INCLUDE NULLS (count FOR age_group IN (COLUMNS('^age_[0-9]+$')))
),
per_key AS (
    SELECT outla, inla, sex, count(DISTINCT rid) AS n_rows,
        count(*) FILTER (WHERE count < 0) AS n_negative,
        count(*) FILTER (WHERE count IS NULL) AS n_null
    FROM cells GROUP BY outla, inla, sex
)
SELECT outla, inla, sex, 'self_flow' AS problem, CAST(0 AS BIGINT) AS n_cells FROM per_key WHERE outla = inla
UNION ALL SELECT outla, inla, sex, 'negative', CAST(n_negative AS BIGINT) FROM per_key WHERE n_negative > 0
UNION ALL SELECT outla, inla, sex, 'null_cell', CAST(n_null AS BIGINT) FROM per_key WHERE n_null > 0
UNION ALL SELECT outla, inla, sex, 'duplicate_key', CAST(n_rows AS BIGINT) FROM per_key WHERE n_rows > 1"""

# Registry movers between distinct focus areas (people in both months whose area changed) against
# the matrix's moves for the same ordered pair of codes.
REGISTRY_VS_OFFICIAL_FLOWS_SQL = f"""WITH {PAIRED_CTE}, {ROW_MOVES_CTE},
internal AS (
    SELECT area0 AS from_area, area1 AS to_area, count(*) AS n_people
    FROM both_months WHERE area0 <> area1 GROUP BY ALL
),
areas AS (SELECT DISTINCT lad_code, lad_name FROM area_lookup),
pairs AS (
    SELECT a.lad_code AS outla, a.lad_name AS from_area, b.lad_code AS inla, b.lad_name AS to_area
    FROM areas a JOIN areas b ON a.lad_code <> b.lad_code
),
pair_moves AS (
    SELECT outla, inla, CASE WHEN count(count) = count(*) THEN CAST(sum(count) AS DOUBLE) END AS moves
    FROM cells GROUP BY outla, inla
),
j AS (
    SELECT p.outla, p.inla, CAST(coalesce(i.n_people, 0) AS BIGINT) AS registry_moves,
        CASE WHEN m.outla IS NULL THEN 0.0 ELSE m.moves END AS official_moves
    FROM pairs p
    LEFT JOIN internal i ON i.from_area = p.from_area AND i.to_area = p.to_area
    LEFT JOIN pair_moves m ON m.outla = p.outla AND m.inla = p.inla
)
SELECT *, CAST(registry_moves AS DOUBLE) / nullif(official_moves, 0) AS ratio FROM j"""
