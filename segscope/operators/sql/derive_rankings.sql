-- Each dated row with ranking and percentile recomputed from index values within client and month.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
),
nr AS (
    SELECT *,
        CASE WHEN index_value IS NOT NULL THEN
            (count(index_value) OVER (PARTITION BY client_id, month_year ORDER BY index_value DESC
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             - count(index_value) OVER (PARTITION BY client_id, month_year, index_value) + 1) END AS new_ranking,
        count(index_value) OVER (PARTITION BY client_id, month_year) AS n_ranked
    FROM dated
),
rk AS (
    SELECT *, floor((20000 * (n_ranked - new_ranking) + n_ranked) / (2 * n_ranked)) / 100.0 AS new_percentile FROM nr
)
SELECT client_id, month, year, month_year, interest_id, composition, index_value,
       new_ranking::INTEGER AS ranking, new_percentile::DOUBLE AS percentile_ranking
FROM rk
