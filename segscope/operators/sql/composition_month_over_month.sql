-- Each key against the interest's previous month with a value: change and percent change.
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
l AS (
    SELECT *, lag(month_year) OVER w AS prev_month, lag(composition) OVER w AS prev_composition
    FROM keys WINDOW w AS (PARTITION BY client_id, interest_id ORDER BY month_year)
)
SELECT client_id, interest_id, month_year, composition, prev_month, prev_composition,
       composition - prev_composition AS change,
       100.0::DOUBLE * (composition - prev_composition) / nullif(prev_composition, 0) AS pct_change
FROM l
