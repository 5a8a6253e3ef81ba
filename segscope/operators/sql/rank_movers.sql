-- Per client and month, the ten interests (plus ties) that climbed most since their previous month present.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
),
keys AS (
    SELECT client_id, interest_id, month_year, min(ranking) AS ranking
    FROM dated WHERE interest_id IS NOT NULL GROUP BY ALL HAVING min(ranking) IS NOT NULL
),
l AS (
    SELECT *, lag(ranking) OVER (PARTITION BY client_id, interest_id ORDER BY month_year) AS prev_ranking FROM keys
)
SELECT client_id, month_year, interest_id, ranking::INTEGER AS ranking, prev_ranking::INTEGER AS prev_ranking,
       (prev_ranking - ranking)::INTEGER AS improvement
FROM l WHERE prev_ranking IS NOT NULL
QUALIFY rank() OVER (PARTITION BY client_id, month_year ORDER BY prev_ranking - ranking DESC) <= 10
