-- Runs of consecutive calendar months in which the same interest leads.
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
),
lead AS (
    SELECT DISTINCT r.client_id, r.month_year, r.interest_id, c.interest_name, r.ratio AS avg_composition
    FROM rat r JOIN cur c ON c.id = r.interest_id
    WHERE r.ratio IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY r.client_id, r.month_year ORDER BY r.ratio DESC) = 1
),
k AS (SELECT DISTINCT client_id, interest_id, interest_name, month_year FROM lead),
g AS (
    SELECT *, year(month_year) * 12 + month(month_year)
              - row_number() OVER (PARTITION BY client_id, interest_id ORDER BY month_year) AS run
    FROM k
)
SELECT client_id, interest_id, interest_name, min(month_year) AS first_month, max(month_year) AS last_month,
       count(*)::BIGINT AS months
FROM g GROUP BY client_id, interest_id, interest_name, run
