-- Every dated row plus the unrounded ratio composition / index_value.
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
SELECT client_id, month, year, month_year, interest_id, composition, index_value, ranking, percentile_ranking,
       ratio AS avg_composition
FROM rat
