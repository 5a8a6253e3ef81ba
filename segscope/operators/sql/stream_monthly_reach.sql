-- Reach per client, interest and month, counting events received within seven days of month end.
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
ok AS (SELECT * FROM ev WHERE received_ts <= (month_year + INTERVAL 1 MONTH + INTERVAL 7 DAY)::TIMESTAMP AT TIME ZONE 'UTC'),
reach AS (
    SELECT e.client_id, e.interest_id, e.month_year, count(DISTINCT e.customer_id) AS reach
    FROM ok e JOIN lists l ON e.client_id = l.client_id AND e.customer_id = l.customer_id
    GROUP BY ALL
)
SELECT r.client_id, r.interest_id, r.month_year, r.reach::BIGINT AS reach, 100.0::DOUBLE * r.reach / s.list_size AS composition
FROM reach r JOIN sizes s ON r.client_id = s.client_id
