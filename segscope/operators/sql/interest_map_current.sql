-- One current row per id: the latest last_modified, null counting oldest.
WITH cur AS (
    SELECT * FROM interest_map WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_modified DESC NULLS LAST) = 1
)
SELECT id, interest_name, interest_summary, created_at, last_modified FROM cur
