-- Each orphan id with its side, and the clients and dated rows it touches.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
),
usage AS (
    SELECT interest_id, count(DISTINCT client_id)::BIGINT AS clients, count(*)::BIGINT AS n_rows
    FROM dated WHERE interest_id IS NOT NULL GROUP BY interest_id
),
m AS (SELECT DISTINCT id FROM interest_map WHERE id IS NOT NULL)
SELECT interest_id, 'fact_only' AS side, clients, n_rows AS rows
FROM usage WHERE interest_id NOT IN (SELECT id FROM m)
UNION ALL
SELECT id AS interest_id, 'map_only' AS side, 0::BIGINT AS clients, 0::BIGINT AS rows
FROM m WHERE id NOT IN (SELECT interest_id FROM usage)
