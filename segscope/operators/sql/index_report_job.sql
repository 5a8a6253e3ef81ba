-- The index stage's returned trend: the leader series with its three-row rolling mean and the leaders one and two rows back.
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
lab AS (
    SELECT *, round(CAST(avg_composition AS DECIMAL(38, 9)), 2)::DOUBLE AS shown,
           coalesce(interest_name, '') || ': ' ||
           regexp_replace(CAST(CAST(round(CAST(avg_composition AS DECIMAL(38, 9)), 2)::DOUBLE AS DECIMAL(38, 2)) AS VARCHAR), '\.?0+$', '') AS label
    FROM lead
),
tr AS (
    SELECT client_id, month_year, interest_id, interest_name, shown AS max_avg_composition,
           round(CAST(avg(avg_composition) OVER (PARTITION BY client_id ORDER BY month_year, interest_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(38, 9)), 2)::DOUBLE
               AS rolling_three_month_max_avg,
           coalesce(lag(label, 1) OVER (PARTITION BY client_id ORDER BY month_year, interest_id), ': ') AS one_month_ago,
           coalesce(lag(label, 2) OVER (PARTITION BY client_id ORDER BY month_year, interest_id), ': ') AS two_month_ago
    FROM lab
)
SELECT * FROM tr WHERE month_year BETWEEN DATE '2023-05-01' AND DATE '2024-04-01'
