-- Where each client's interest stands against the client's latest month.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
),
keys AS (
    SELECT client_id, interest_id, month_year, max(composition) AS composition,
           ((year(month_year) - 2023) * 12 + month(month_year) - 3)::DOUBLE AS t
    FROM dated WHERE interest_id IS NOT NULL GROUP BY client_id, interest_id, month_year
    HAVING max(composition) IS NOT NULL
),
per AS (
    SELECT client_id, interest_id, min(month_year) AS first_month, max(month_year) AS last_month,
           count(*)::BIGINT AS months_present, avg(composition) AS mean_composition,
           regr_slope(composition, t) AS slope
    FROM keys GROUP BY ALL
),
latest AS (SELECT client_id, max(month_year) AS l FROM dated GROUP BY ALL),
j AS (
    SELECT per.*, slope / nullif(mean_composition, 0) AS rel,
           (year(l) * 12 + month(l)) - (year(last_month) * 12 + month(last_month)) AS since_last,
           (year(l) * 12 + month(l)) - (year(first_month) * 12 + month(first_month)) AS since_first
    FROM per JOIN latest USING (client_id)
)
SELECT client_id, interest_id, first_month, last_month, months_present, mean_composition, slope,
       rel AS relative_slope,
       CASE WHEN since_last >= 2 THEN 'lapsed' WHEN since_first < 3 THEN 'new'
            WHEN rel > 0.02 THEN 'growing' WHEN rel < -0.02 THEN 'fading' ELSE 'stable' END AS stage
FROM j
