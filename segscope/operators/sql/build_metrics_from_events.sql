-- The monthly measure table derived from events, in the delivered layout.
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
reach AS (
    SELECT e.client_id, e.interest_id, e.month_year, count(DISTINCT e.customer_id) AS reach
    FROM ev e JOIN lists l ON e.client_id = l.client_id AND e.customer_id = l.customer_id
    GROUP BY ALL
),
comp AS (
    SELECT r.client_id, r.interest_id, r.month_year, r.reach::BIGINT AS reach, s.list_size::BIGINT AS list_size,
           100.0::DOUBLE * r.reach / s.list_size AS composition
    FROM reach r JOIN sizes s ON r.client_id = s.client_id
),
k AS (SELECT count(*) AS k FROM sizes WHERE list_size > 0),
idx AS (
    SELECT c.*, c.composition / nullif(sum(c.composition) OVER (PARTITION BY interest_id, month_year) / k.k, 0)
               AS index_value
    FROM comp c, k
),
rk AS (
    SELECT *, rank() OVER (PARTITION BY client_id, month_year ORDER BY round(index_value, 9) DESC) AS ranking,
           count(*) OVER (PARTITION BY client_id, month_year) AS n
    FROM idx
)
SELECT client_id, month(month_year)::INTEGER AS month, year(month_year)::INTEGER AS year, month_year, interest_id,
       composition, index_value, ranking::INTEGER AS ranking, 100.0::DOUBLE * (n - ranking) / n AS percentile_ranking
FROM rk
