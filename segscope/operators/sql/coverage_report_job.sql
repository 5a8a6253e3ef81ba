-- Per client: the 90 percent threshold, interests, interests kept and the six-month removal impact.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
), im AS (
    SELECT client_id, interest_id, count(DISTINCT month_year) AS total_months, count(*) AS n_rows
    FROM dated WHERE interest_id IS NOT NULL GROUP BY client_id, interest_id
),
h AS (SELECT client_id, total_months, count(*) AS total_ids FROM im GROUP BY ALL),
acc AS (
    SELECT *, sum(total_ids) OVER (PARTITION BY client_id ORDER BY total_months DESC) AS cum,
              sum(total_ids) OVER (PARTITION BY client_id) AS tot
    FROM h
),
thr AS (SELECT client_id, max(total_months) AS t FROM acc WHERE cum * 100 >= 90 * tot GROUP BY client_id),
tot_rows AS (SELECT client_id, count(*) AS n_rows FROM dated GROUP BY client_id),
s AS (SELECT client_id, count(*) AS interests, count(*) FILTER (WHERE total_months >= 6) AS kept,
             coalesce(sum(n_rows) FILTER (WHERE total_months < 6), 0) AS r
      FROM im GROUP BY client_id)
SELECT t.client_id, thr.t::INTEGER AS coverage_threshold, coalesce(s.interests, 0)::BIGINT AS interests,
       coalesce(s.kept, 0)::BIGINT AS interests_kept, coalesce(s.r, 0)::BIGINT AS records_to_remove,
       round(CAST(100.0::DOUBLE * coalesce(s.r, 0) / t.n_rows AS DECIMAL(38, 9)), 2)::DOUBLE AS percent_records_to_remove
FROM tot_rows t LEFT JOIN s ON t.client_id = s.client_id LEFT JOIN thr ON t.client_id = thr.client_id
