-- Histogram of interests by months present, accumulated from the longest coverage down.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
), im AS (
    SELECT client_id, interest_id, count(DISTINCT month_year) AS total_months, count(*) AS n_rows
    FROM dated WHERE interest_id IS NOT NULL GROUP BY client_id, interest_id
),
h AS (SELECT client_id, total_months, count(*) AS total_ids FROM im GROUP BY ALL),
acc AS (
    SELECT *, sum(total_ids) OVER (PARTITION BY client_id ORDER BY total_months DESC) AS cum,
              sum(total_ids) OVER (PARTITION BY client_id) AS tot
    FROM h
)
SELECT client_id, total_months::BIGINT AS total_months, total_ids::BIGINT AS total_ids,
       cum::BIGINT AS cumulative_sum, round(CAST(100.0::DOUBLE * cum / tot AS DECIMAL(38, 9)), 2)::DOUBLE AS cumulative_perc
FROM acc
