-- Per client, dated rows whose month starts before the creation instant of the current map row.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
), cur AS (
    SELECT * FROM interest_map WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_modified DESC NULLS LAST) = 1
)
SELECT d.client_id,
       count(*) FILTER (WHERE c.created_at IS NOT NULL AND d.month_year::TIMESTAMP < c.created_at)::BIGINT AS true_errors
FROM dated d LEFT JOIN cur c ON d.interest_id = c.id
GROUP BY d.client_id
