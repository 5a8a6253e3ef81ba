-- Interests appearing most often in a client's monthly top-ten lists, ties kept.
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
),
top AS (
    SELECT r.client_id, r.month_year, r.interest_id, c.interest_name,
           round(CAST(r.ratio AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_composition, r.rnk::INTEGER AS rnk
    FROM ranked r JOIN cur c ON c.id = r.interest_id WHERE r.rnk <= 10
),
freq AS (SELECT client_id, interest_id, interest_name, count(*)::BIGINT AS frequency FROM top GROUP BY ALL)
SELECT * FROM freq QUALIFY rank() OVER (PARTITION BY client_id ORDER BY frequency DESC) <= 1
