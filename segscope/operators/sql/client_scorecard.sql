-- One row per client across stages: quality, coverage, leadership and the latest top-ten level.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
), cur AS (
    SELECT * FROM interest_map WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_modified DESC NULLS LAST) = 1
),
rat AS (SELECT *, composition / nullif(index_value, 0) AS ratio FROM dated),
lead AS (
    SELECT DISTINCT r.client_id, r.month_year, r.interest_id, r.ratio
    FROM rat r JOIN cur c ON c.id = r.interest_id WHERE r.ratio IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY r.client_id, r.month_year ORDER BY r.ratio DESC) = 1
), im AS (
    SELECT client_id, interest_id, count(DISTINCT month_year) AS total_months, count(*) AS n_rows
    FROM dated WHERE interest_id IS NOT NULL GROUP BY client_id, interest_id
),
base AS (SELECT client_id, count(*) AS n_rows, count(*) FILTER (WHERE NOT coalesce(month BETWEEN 1 AND 12 AND year IS NOT NULL, false)) AS undated FROM interest_metrics GROUP BY ALL),
dm AS (SELECT client_id, count(DISTINCT interest_id) AS interests, count(DISTINCT month_year) AS months,
              max(month_year) AS latest_month FROM dated GROUP BY ALL),
es AS (SELECT client_id, count(*) FILTER (WHERE total_months >= 6) AS est FROM im GROUP BY ALL),
ld AS (SELECT client_id, count(DISTINCT interest_id) AS leaders FROM lead GROUP BY ALL),
rk AS (SELECT *, dense_rank() OVER (PARTITION BY client_id, month_year ORDER BY ratio DESC) AS rnk FROM rat WHERE ratio IS NOT NULL),
ta AS (SELECT client_id, month_year, round(CAST(avg(ratio) AS DECIMAL(38, 9)), 2)::DOUBLE AS v FROM rk WHERE rnk <= 10 GROUP BY ALL)
SELECT b.client_id, b.n_rows::BIGINT AS rows, round(CAST(100.0::DOUBLE * b.undated / b.n_rows AS DECIMAL(38, 9)), 2)::DOUBLE AS undated_percent,
       coalesce(dm.interests, 0)::BIGINT AS interests, coalesce(es.est, 0)::BIGINT AS established,
       coalesce(dm.months, 0)::BIGINT AS months, coalesce(ld.leaders, 0)::BIGINT AS distinct_leaders,
       dm.latest_month, ta.v AS latest_top_10_avg
FROM base b LEFT JOIN dm ON dm.client_id = b.client_id LEFT JOIN es ON es.client_id = b.client_id
LEFT JOIN ld ON ld.client_id = b.client_id
LEFT JOIN ta ON ta.client_id = b.client_id AND ta.month_year = dm.latest_month
