-- Interests that enter, leave or move in the monthly top-ten lists once restatements are applied.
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
),
merged AS (
SELECT d.* FROM dated d
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.client_id = d.client_id AND w.interest_id = d.interest_id
                  AND w.month_year = d.month_year)
UNION ALL
SELECT client_id, month(month_year)::INTEGER, year(month_year)::INTEGER, month_year, interest_id,
       composition, index_value, ranking, percentile_ranking
FROM win WHERE act = 'upsert'
),
cur AS (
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
rat2 AS (
    SELECT *, composition / nullif(index_value, 0) AS ratio FROM merged
),
ranked2 AS (
    SELECT *, dense_rank() OVER (PARTITION BY client_id, month_year ORDER BY ratio DESC) AS rnk
    FROM rat2 WHERE ratio IS NOT NULL
),
top2 AS (
    SELECT r.client_id, r.month_year, r.interest_id, c.interest_name,
           round(CAST(r.ratio AS DECIMAL(38, 9)), 2)::DOUBLE AS avg_composition, r.rnk::INTEGER AS rnk
    FROM ranked2 r JOIN cur c ON c.id = r.interest_id WHERE r.rnk <= 10
),
a AS (SELECT client_id, month_year, interest_id, interest_name, min(rnk) AS rnk FROM top GROUP BY ALL),
b AS (SELECT client_id, month_year, interest_id, interest_name, min(rnk) AS rnk FROM top2 GROUP BY ALL)
SELECT coalesce(a.client_id, b.client_id) AS client_id, coalesce(a.month_year, b.month_year) AS month_year,
       coalesce(a.interest_id, b.interest_id) AS interest_id, coalesce(a.interest_name, b.interest_name) AS interest_name,
       a.rnk::INTEGER AS rank_before, b.rnk::INTEGER AS rank_after,
       CASE WHEN a.rnk IS NULL THEN 'entered' WHEN b.rnk IS NULL THEN 'left' ELSE 'moved' END AS change
FROM a FULL JOIN b ON a.client_id = b.client_id AND a.month_year = b.month_year AND a.interest_id = b.interest_id
WHERE a.rnk IS DISTINCT FROM b.rnk
