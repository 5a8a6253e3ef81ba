-- Lowest and highest percentile with their earliest months, for the most volatile interests.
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
estm AS (SELECT * FROM est WHERE interest_id IN (SELECT id FROM cur)),
dev AS (
    SELECT client_id, interest_id, stddev_samp(percentile_ranking) AS d FROM est GROUP BY ALL
),
cut AS (
    SELECT * FROM dev WHERE d IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY client_id ORDER BY round(d, 9) DESC) <= 5
)
SELECT e.client_id, e.interest_id, c.interest_name,
       min(e.percentile_ranking) AS min_percentile_rank, max(e.percentile_ranking) AS max_percentile_rank,
       arg_min(e.month_year, (e.percentile_ranking, e.month_year)) FILTER (WHERE e.percentile_ranking IS NOT NULL)
           AS min_percentile_rank_month,
       arg_min(e.month_year, (-e.percentile_ranking, e.month_year)) FILTER (WHERE e.percentile_ranking IS NOT NULL)
           AS max_percentile_rank_month
FROM est e
JOIN cut ON cut.client_id = e.client_id AND cut.interest_id = e.interest_id
JOIN cur c ON c.id = e.interest_id
GROUP BY ALL
