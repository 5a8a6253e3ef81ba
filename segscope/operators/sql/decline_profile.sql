-- Peak, trough and latest leader ratio per client, and the fall from peak to latest.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
), cur AS (
    SELECT * FROM interest_map WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_modified DESC NULLS LAST) = 1
),
rat AS (
    SELECT *, composition / nullif(index_value, 0) AS ratio FROM dated
),
lead AS (
    SELECT DISTINCT r.client_id, r.month_year, r.interest_id, c.interest_name, r.ratio AS avg_composition
    FROM rat r JOIN cur c ON c.id = r.interest_id
    WHERE r.ratio IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY r.client_id, r.month_year ORDER BY r.ratio DESC) = 1
),
s AS (SELECT DISTINCT client_id, month_year, avg_composition AS v FROM lead),
p AS (
    SELECT client_id, max(v) AS peak_value, arg_min(month_year, (-v, month_year)) AS peak_month,
           min(v) AS trough_value, arg_min(month_year, (v, month_year)) AS trough_month,
           arg_max(v, month_year) AS latest_value, max(month_year) AS latest_month
    FROM s GROUP BY client_id
)
SELECT *, peak_month < trough_month AS peak_before_trough,
       round(CAST(100.0::DOUBLE * (peak_value - latest_value) / nullif(peak_value, 0) AS DECIMAL(38, 9)), 2)::DOUBLE AS fall_percent
FROM p
