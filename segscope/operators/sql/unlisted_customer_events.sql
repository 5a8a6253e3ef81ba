-- Per client, events from customers missing from that client's list.
WITH first AS (
    SELECT * FROM interest_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
),
e AS (SELECT event_id, client_id, customer_id FROM first WHERE customer_id IS NOT NULL),
lists AS (SELECT DISTINCT client_id, customer_id FROM client_audience WHERE customer_id IS NOT NULL),
f AS (
    SELECT e.*, l.customer_id IS NULL AS unlisted
    FROM e LEFT JOIN lists l ON e.client_id = l.client_id AND e.customer_id = l.customer_id
)
SELECT client_id, count(*)::BIGINT AS events, count(*) FILTER (WHERE unlisted)::BIGINT AS unlisted_events,
       count(DISTINCT customer_id) FILTER (WHERE unlisted)::BIGINT AS unlisted_customers,
       round(CAST(100.0::DOUBLE * count(*) FILTER (WHERE unlisted) / count(*) AS DECIMAL(38, 9)), 2)::DOUBLE AS unlisted_percent
FROM f GROUP BY client_id
