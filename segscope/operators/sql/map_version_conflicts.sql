-- Map ids held more than once: rows, distinct versions, distinct names, modification range.
WITH versions AS (
    SELECT id, interest_name, interest_summary, created_at, last_modified, count(*) AS copies
    FROM interest_map WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT id, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS versions,
       count(DISTINCT interest_name)::BIGINT AS names,
       min(last_modified) AS first_modified, max(last_modified) AS last_modified
FROM versions GROUP BY id HAVING sum(copies) >= 2
