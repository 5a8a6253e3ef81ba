-- Per interest and month, how far clients' implied all-client averages disagree.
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
)
SELECT interest_id, month_year, count(DISTINCT client_id)::BIGINT AS clients, min(ratio) AS min_ratio,
       max(ratio) AS max_ratio, 100.0::DOUBLE * (max(ratio) - min(ratio)) / nullif(min(ratio), 0) AS spread_percent
FROM rat WHERE interest_id IS NOT NULL AND ratio IS NOT NULL GROUP BY ALL
