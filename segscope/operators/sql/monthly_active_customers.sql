-- Per client and month: active customers, listed active ones and their share of the list.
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
t AS (SELECT DISTINCT client_id, month_year, customer_id FROM ev),
a AS (
    SELECT t.client_id, t.month_year, count(*) AS active_customers, count(l.customer_id) AS listed_active
    FROM t LEFT JOIN lists l ON t.client_id = l.client_id AND t.customer_id = l.customer_id
    GROUP BY ALL
)
SELECT a.client_id, a.month_year, a.active_customers::BIGINT AS active_customers,
       a.listed_active::BIGINT AS listed_active, coalesce(s.list_size, 0)::BIGINT AS list_size,
       100.0::DOUBLE * a.listed_active / nullif(s.list_size, 0) AS active_percent
FROM a LEFT JOIN sizes s ON a.client_id = s.client_id
