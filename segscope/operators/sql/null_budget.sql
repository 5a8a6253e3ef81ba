-- Per client, the undated share against a 10 percent budget.
SELECT client_id,
       round(CAST(100.0::DOUBLE * null_count / n_rows AS DECIMAL(38, 9)), 2)::DOUBLE AS null_percentage,
       null_count,
       (100.0::DOUBLE * null_count / n_rows) < 10 AS can_drop
FROM (
    SELECT client_id, count(*) AS n_rows, count(*) FILTER (WHERE NOT coalesce(month BETWEEN 1 AND 12 AND year IS NOT NULL, false))::BIGINT AS null_count
    FROM interest_metrics GROUP BY client_id
)
