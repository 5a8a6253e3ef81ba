-- Dated rows of interests present in at least six months for their client.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
), im AS (
    SELECT client_id, interest_id, count(DISTINCT month_year) AS total_months, count(*) AS n_rows
    FROM dated WHERE interest_id IS NOT NULL GROUP BY client_id, interest_id
)
SELECT d.* FROM dated d
JOIN im ON d.client_id = im.client_id AND d.interest_id = im.interest_id
WHERE im.total_months >= 6
