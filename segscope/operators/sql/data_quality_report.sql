-- The eight stage-one checks over all clients, one row each.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
), cur AS (
    SELECT * FROM interest_map WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_modified DESC NULLS LAST) = 1
),
f AS (SELECT DISTINCT interest_id FROM dated WHERE interest_id IS NOT NULL),
m AS (SELECT DISTINCT id FROM interest_map WHERE id IS NOT NULL),
stats AS (SELECT count(*) AS n_rows, count(*) FILTER (WHERE NOT coalesce(month BETWEEN 1 AND 12 AND year IS NOT NULL, false)) AS undated FROM interest_metrics),
created AS (
    SELECT count(*) FILTER (WHERE c.created_at IS NOT NULL AND d.month_year::TIMESTAMP < c.created_at) AS a,
           count(*) FILTER (WHERE c.created_at IS NOT NULL
                            AND d.month_year < date_trunc('month', c.created_at)::DATE) AS b
    FROM dated d LEFT JOIN cur c ON d.interest_id = c.id
)
SELECT 'undated_rows' AS "check", undated::DOUBLE AS value FROM stats
UNION ALL SELECT 'undated_percent', round(CAST(100.0::DOUBLE * undated / nullif(n_rows, 0) AS DECIMAL(38, 9)), 2)::DOUBLE FROM stats
UNION ALL SELECT 'fact_only_ids', (SELECT count(*) FROM f WHERE interest_id NOT IN (SELECT id FROM m))::DOUBLE
UNION ALL SELECT 'map_only_ids', (SELECT count(*) FROM m WHERE id NOT IN (SELECT interest_id FROM f))::DOUBLE
UNION ALL SELECT 'map_ids', (SELECT count(id) FROM interest_map)::DOUBLE
UNION ALL SELECT 'map_distinct_ids', (SELECT count(DISTINCT id) FROM interest_map)::DOUBLE
UNION ALL SELECT 'rows_before_creation', a::DOUBLE FROM created
UNION ALL SELECT 'rows_before_creation_month', b::DOUBLE FROM created
