"""Reference SQL for the kernel bandwidths and smoothed age distributions of migrants aged 17 and
over, at the default year and months, over views named after the input tables. The weighted sample
is written out row by row here (each age repeated by its rounded count), which is what the
bandwidth rule is defined on.
"""

from popflow.operators.compare_sql import COMBINED_CTE

# Rounded counts as weights, each age repeated that many times; Silverman's rule with fallbacks.
BANDWIDTH_CTE = f"""{COMBINED_CTE},
weighted AS (
    SELECT area, event, source, age_num, CAST(round_even(num_people, 0) AS BIGINT) AS w
    FROM combined WHERE age_num >= 17 AND event IN ('immigrations', 'emigrations')
),
sample AS (SELECT area, event, source, age_num, unnest(range(w)) AS i FROM weighted WHERE w > 0),
stats AS (
    SELECT area, event, source, CAST(count(*) AS DOUBLE) AS n, stddev_samp(age_num) AS sd,
        quantile_cont(age_num, 0.25) AS q1, quantile_cont(age_num, 0.75) AS q3, min(abs(age_num)) AS smallest
    FROM sample GROUP BY area, event, source
),
bandwidths AS (
    SELECT area, event, source, n, sd, q1, q3,
        0.9 * CASE WHEN least(sd, (q3 - q1) / 1.34) <> 0 THEN least(sd, (q3 - q1) / 1.34)
                   WHEN sd <> 0 THEN sd WHEN smallest <> 0 THEN smallest ELSE 1 END * pow(n, -0.2) AS bandwidth
    FROM stats WHERE n >= 2
)"""

DENSITY_BANDWIDTH_SQL = f"WITH {BANDWIDTH_CTE} SELECT * FROM bandwidths"

# Gaussian kernel density of one area's emigrant ages per source on 512 even points spanning the
# ages with positive weight of every source that has a bandwidth.
AGE_DENSITY_SQL = f"""WITH {BANDWIDTH_CTE},
kept AS (
    SELECT w.source, w.age_num, w.w, b.n, b.bandwidth AS h
    FROM weighted w JOIN bandwidths b ON b.area = w.area AND b.event = w.event AND b.source = w.source
    WHERE w.area = 'North Fenmoor' AND w.event = 'emigrations' AND w.w > 0
),
span AS (SELECT min(age_num) AS lo, max(age_num) AS hi FROM kept),
points AS (SELECT g AS grid_no, lo + g * (hi - lo) / 511 AS x FROM span, range(512) t(g))
SELECT 'emigrations' AS event, 'North Fenmoor' AS area, k.source, CAST(g.grid_no AS INTEGER) AS grid_no, g.x,
    sum(k.w * exp(-0.5 * pow((g.x - k.age_num) / k.h, 2))) / sqrt(2 * pi()) / (any_value(k.n) * any_value(k.h)) AS density
FROM points g, kept k
GROUP BY k.source, g.grid_no, g.x"""
