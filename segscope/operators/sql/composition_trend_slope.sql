-- Least-squares slope of each established interest's monthly composition, per month since 2023-03.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
),
keys AS (
    SELECT client_id, interest_id, month_year, max(composition) AS composition
    FROM dated WHERE interest_id IS NOT NULL GROUP BY ALL HAVING max(composition) IS NOT NULL
), im AS (
    SELECT client_id, interest_id, count(DISTINCT month_year) AS total_months, count(*) AS n_rows
    FROM dated WHERE interest_id IS NOT NULL GROUP BY client_id, interest_id
),
pts AS (
    SELECT im.client_id, im.interest_id, k.composition, ((year(k.month_year) - 2023) * 12 + month(k.month_year) - 3)::DOUBLE AS t
    FROM im LEFT JOIN keys k ON k.client_id = im.client_id AND k.interest_id = im.interest_id
    WHERE im.total_months >= 6
)
SELECT client_id, interest_id, count(composition)::BIGINT AS n_points, avg(composition) AS mean_composition,
       CASE WHEN count(composition) >= 2 THEN covar_pop(t, composition) / nullif(var_pop(t), 0) END AS slope
FROM pts GROUP BY ALL
