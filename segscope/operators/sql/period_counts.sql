-- Rows per client and rebuilt month; undated rows form the null group, listed first.
SELECT client_id,
       CASE WHEN month BETWEEN 1 AND 12 AND year IS NOT NULL THEN make_date(year, month, 1) END AS month_year,
       count(*)::BIGINT AS no_of_records
FROM interest_metrics
GROUP BY 1, 2
ORDER BY client_id, month_year NULLS FIRST
