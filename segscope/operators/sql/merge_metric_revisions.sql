-- The cleansed fact with each revised key replaced by its winning upsert or removed by a delete.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
),
rv AS (
    SELECT DISTINCT ON (revision_id) *, lower(trim(action)) AS act FROM metric_revisions
),
win AS (
    SELECT * FROM rv WHERE act IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY client_id, interest_id, month_year
                               ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT d.* FROM dated d
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.client_id = d.client_id AND w.interest_id = d.interest_id
                  AND w.month_year = d.month_year)
UNION ALL
SELECT client_id, month(month_year)::INTEGER, year(month_year)::INTEGER, month_year, interest_id,
       composition, index_value, ranking, percentile_ranking
FROM win WHERE act = 'upsert'
