-- Rows of interests present in fewer than six months, and their share of the dated rows.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
), im AS (
    SELECT client_id, interest_id, count(DISTINCT month_year) AS total_months, count(*) AS n_rows
    FROM dated WHERE interest_id IS NOT NULL GROUP BY client_id, interest_id
),
tot AS (SELECT client_id, count(*) AS n_rows FROM dated GROUP BY client_id),
rem AS (SELECT client_id, sum(n_rows) AS r FROM im WHERE total_months < 6 GROUP BY client_id)
SELECT tot.client_id, coalesce(rem.r, 0)::BIGINT AS records_to_remove,
       round(CAST(100.0::DOUBLE * coalesce(rem.r, 0) / tot.n_rows AS DECIMAL(38, 9)), 2)::DOUBLE AS percent_records_to_remove
FROM tot LEFT JOIN rem ON tot.client_id = rem.client_id
