-- Every raw measure row with month_year rebuilt from month and year; null unless month is 1-12 and year is set.
SELECT client_id, month, year,
       CASE WHEN month BETWEEN 1 AND 12 AND year IS NOT NULL THEN make_date(year, month, 1) END AS month_year,
       interest_id, composition, index_value, ranking, percentile_ranking
FROM interest_metrics
