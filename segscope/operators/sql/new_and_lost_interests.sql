-- Per client and month: interests present, first seen and last seen there.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
),
sp AS (SELECT client_id, interest_id, min(month_year) AS f, max(month_year) AS l
       FROM dated WHERE interest_id IS NOT NULL GROUP BY ALL),
p AS (SELECT client_id, month_year, count(DISTINCT interest_id) AS interests FROM dated GROUP BY ALL)
SELECT p.client_id, p.month_year, p.interests::BIGINT AS interests,
       (SELECT count(*) FROM sp WHERE sp.client_id = p.client_id AND sp.f = p.month_year)::BIGINT AS first_seen,
       (SELECT count(*) FROM sp WHERE sp.client_id = p.client_id AND sp.l = p.month_year)::BIGINT AS last_seen
FROM p
