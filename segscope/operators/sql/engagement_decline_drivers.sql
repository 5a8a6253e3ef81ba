-- Each client's busiest month against its latest: customers, interests per customer, declined interests.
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
t AS (SELECT DISTINCT client_id, customer_id, interest_id, month_year FROM listed),
m AS (SELECT client_id, month_year, count(*) AS touches, count(DISTINCT customer_id) AS customers FROM t GROUP BY ALL),
p AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY touches DESC, month_year) = 1),
l AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY month_year DESC) = 1),
i AS (SELECT client_id, interest_id, month_year, count(*) AS n FROM t GROUP BY ALL),
d AS (
    SELECT p.client_id, count(*) AS peak_interests, count(*) FILTER (coalesce(b.n, 0) < a.n) AS declined_interests
    FROM p JOIN l ON l.client_id = p.client_id
    JOIN i a ON a.client_id = p.client_id AND a.month_year = p.month_year
    LEFT JOIN i b ON b.client_id = p.client_id AND b.month_year = l.month_year AND b.interest_id = a.interest_id
    GROUP BY p.client_id
)
SELECT p.client_id, p.month_year AS peak_month, l.month_year AS latest_month, p.touches::BIGINT AS peak_touches,
       l.touches::BIGINT AS latest_touches, p.customers::BIGINT AS peak_customers, l.customers::BIGINT AS latest_customers,
       l.customers::DOUBLE / p.customers AS customers_ratio,
       (l.touches::DOUBLE / l.customers) / (p.touches::DOUBLE / p.customers) AS breadth_ratio,
       d.peak_interests::BIGINT AS peak_interests, d.declined_interests::BIGINT AS declined_interests
FROM p JOIN l ON l.client_id = p.client_id JOIN d ON d.client_id = p.client_id
