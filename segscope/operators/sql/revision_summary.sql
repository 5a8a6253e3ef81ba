-- Per client with revisions: read, ignored, keys revised, winners by action and new keys.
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
fk AS (SELECT DISTINCT client_id, interest_id, month_year FROM dated WHERE interest_id IS NOT NULL),
r AS (SELECT client_id, count(*) AS revisions, count(*) FILTER (WHERE act NOT IN ('upsert', 'delete') OR act IS NULL) AS ignored
      FROM rv GROUP BY ALL),
w AS (
    SELECT win.client_id, count(*) AS keys_revised, count(*) FILTER (WHERE act = 'upsert') AS upserts,
           count(*) FILTER (WHERE act = 'delete') AS deletes,
           count(*) FILTER (WHERE act = 'upsert' AND fk.client_id IS NULL) AS new_keys
    FROM win LEFT JOIN fk ON fk.client_id = win.client_id AND fk.interest_id = win.interest_id
                          AND fk.month_year = win.month_year
    GROUP BY ALL
)
SELECT r.client_id, r.revisions::BIGINT AS revisions, r.ignored::BIGINT AS ignored,
       coalesce(w.keys_revised, 0)::BIGINT AS keys_revised, coalesce(w.upserts, 0)::BIGINT AS upserts,
       coalesce(w.deletes, 0)::BIGINT AS deletes, coalesce(w.new_keys, 0)::BIGINT AS new_keys
FROM r LEFT JOIN w ON r.client_id = w.client_id
