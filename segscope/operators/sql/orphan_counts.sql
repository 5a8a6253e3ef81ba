-- Distinct ids on one side only: dated fact without map row, map without dated row.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
),
f AS (SELECT DISTINCT interest_id FROM dated WHERE interest_id IS NOT NULL),
m AS (SELECT DISTINCT id FROM interest_map WHERE id IS NOT NULL)
SELECT (SELECT count(*) FROM f WHERE interest_id NOT IN (SELECT id FROM m))::BIGINT AS not_in_interest_map_table,
       (SELECT count(*) FROM m WHERE id NOT IN (SELECT interest_id FROM f))::BIGINT AS not_in_interest_metrics_table
