-- The dated fact with every stored map row of its id attached.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
)
SELECT d.client_id, d.month, d.year, d.month_year, d.interest_id, d.composition, d.index_value,
       d.ranking, d.percentile_ranking, m.interest_name, m.interest_summary, m.created_at, m.last_modified
FROM dated d JOIN interest_map m ON d.interest_id = m.id
