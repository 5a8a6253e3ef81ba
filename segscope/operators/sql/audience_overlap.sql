-- Pairwise audience overlap of each client's twenty widest-reaching interests.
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
aud AS (
    SELECT DISTINCT e.client_id, e.interest_id, e.customer_id
    FROM ev e JOIN lists l ON e.client_id = l.client_id AND e.customer_id = l.customer_id
),
sz AS (SELECT client_id, interest_id, count(*) AS n FROM aud GROUP BY ALL),
kept AS (SELECT * FROM sz QUALIFY rank() OVER (PARTITION BY client_id ORDER BY n DESC) <= 20),
ka AS (SELECT a.* FROM aud a JOIN kept k ON a.client_id = k.client_id AND a.interest_id = k.interest_id),
pairs AS (
    SELECT x.client_id, x.interest_id AS interest_a, y.interest_id AS interest_b, count(*) AS shared
    FROM ka x JOIN ka y ON x.client_id = y.client_id AND x.customer_id = y.customer_id AND x.interest_id < y.interest_id
    GROUP BY ALL
)
SELECT p.client_id, p.interest_a, p.interest_b, p.shared::BIGINT AS shared, p.shared / (a.n + b.n - p.shared)::DOUBLE AS jaccard
FROM pairs p
JOIN kept a ON a.client_id = p.client_id AND a.interest_id = p.interest_a
JOIN kept b ON b.client_id = p.client_id AND b.interest_id = p.interest_b
