-- Named interests present in every observed month of their client.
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
cm AS (SELECT client_id, count(DISTINCT month_year) AS client_months FROM dated GROUP BY client_id)
SELECT im.client_id, im.interest_id, cur.interest_name, im.total_months::BIGINT AS total_months
FROM im JOIN cm ON im.client_id = cm.client_id AND im.total_months = cm.client_months
JOIN cur ON cur.id = im.interest_id
