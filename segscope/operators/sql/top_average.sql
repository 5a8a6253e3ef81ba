-- Mean unrounded ratio of each client-month's top-ten distinct-ratio rows, rounded once.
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
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY client_id, month_year ORDER BY ratio DESC) AS rnk
    FROM rat WHERE ratio IS NOT NULL
)
SELECT client_id, month_year, round(CAST(avg(ratio) AS DECIMAL(38, 9)), 2)::DOUBLE AS monthly_top_10_avg_composition
FROM ranked WHERE rnk <= 10 GROUP BY ALL
