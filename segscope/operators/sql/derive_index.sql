-- Each key's composition as a multiple of its interest-month mean over all active clients.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
),
keys AS (
    SELECT client_id, interest_id, month_year, max(composition) AS composition
    FROM dated WHERE interest_id IS NOT NULL GROUP BY ALL HAVING max(composition) IS NOT NULL
),
k AS (SELECT month_year, count(DISTINCT client_id) AS k FROM dated GROUP BY ALL),
m AS (
    SELECT keys.interest_id, keys.month_year, sum(keys.composition) / k.k AS all_client_mean
    FROM keys JOIN k ON keys.month_year = k.month_year GROUP BY keys.interest_id, keys.month_year, k.k
)
SELECT keys.client_id, keys.interest_id, keys.month_year, keys.composition, m.all_client_mean,
       keys.composition / nullif(m.all_client_mean, 0) AS derived_index
FROM keys JOIN m ON keys.interest_id = m.interest_id AND keys.month_year = m.month_year
