-- Reaches that events received more than seven days after their month's end would change.
WITH first AS (
    SELECT * FROM interest_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
),
ev AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(event_ts)))::DATE AS month_year
    FROM first
    WHERE customer_id IS NOT NULL AND interest_id IS NOT NULL
      AND make_timestamp(epoch_us(event_ts))::DATE BETWEEN DATE '2023-03-01' AND DATE '2024-04-30'
),
lists AS (SELECT DISTINCT client_id, customer_id FROM client_audience WHERE customer_id IS NOT NULL),
sizes AS (SELECT client_id, count(DISTINCT customer_id) AS list_size FROM client_audience GROUP BY client_id),
listed AS (
    SELECT ev.* FROM ev JOIN lists l ON ev.client_id = l.client_id AND ev.customer_id = l.customer_id
),
r AS (
    SELECT client_id, interest_id, month_year, count(DISTINCT customer_id) AS full_reach,
           count(DISTINCT customer_id) FILTER (
               make_timestamp(epoch_us(received_ts)) <= month_year + INTERVAL 1 MONTH + INTERVAL 7 DAY) AS closed_reach
    FROM listed GROUP BY ALL
)
SELECT r.client_id, r.interest_id, r.month_year, r.closed_reach::BIGINT AS closed_reach, r.full_reach::BIGINT AS full_reach,
       100.0::DOUBLE * r.closed_reach / s.list_size AS closed_composition,
       100.0::DOUBLE * r.full_reach / s.list_size AS full_composition
FROM r JOIN sizes s ON s.client_id = r.client_id WHERE r.full_reach > r.closed_reach
