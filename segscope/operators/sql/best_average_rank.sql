-- Established mapped interests with the five lowest mean rankings, ties kept.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
), cur AS (
    SELECT * FROM interest_map WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_modified DESC NULLS LAST) = 1
), im AS (
    SELECT client_id, interest_id, count(DISTINCT month_year) AS total_months, count(*) AS n_rows
    FROM dated WHERE interest_id IS NOT NULL GROUP BY client_id, interest_id
),
est AS (
    SELECT d.* FROM dated d
    JOIN im ON d.client_id = im.client_id AND d.interest_id = im.interest_id AND im.total_months >= 6
),
estm AS (SELECT * FROM est WHERE interest_id IN (SELECT id FROM cur)), means AS (
    SELECT e.client_id, e.interest_id, c.interest_name, avg(e.ranking) AS avg_ranking
    FROM estm e JOIN cur c ON c.id = e.interest_id
    GROUP BY e.client_id, e.interest_id, c.interest_name
),
best AS (
    SELECT * FROM means WHERE avg_ranking IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY client_id ORDER BY round(avg_ranking, 9)) <= 5
)
SELECT client_id, interest_id, interest_name, avg_ranking FROM best
