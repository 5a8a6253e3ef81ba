-- First and last month of each interest and the calendar months missing between them.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
)
SELECT client_id, interest_id, min(month_year) AS first_month, max(month_year) AS last_month,
       count(DISTINCT month_year)::BIGINT AS months_present,
       ((year(max(month_year)) * 12 + month(max(month_year))) - (year(min(month_year)) * 12 + month(min(month_year)))
        + 1 - count(DISTINCT month_year))::BIGINT AS missing_months
FROM dated WHERE interest_id IS NOT NULL GROUP BY client_id, interest_id
