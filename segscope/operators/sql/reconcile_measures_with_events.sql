-- Per client and month, how many delivered compositions the events confirm, contradict or don't know.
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
delivered AS (
    SELECT client_id, interest_id, make_date(year, month, 1) AS month_year, max(composition) AS composition
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL AND interest_id IS NOT NULL AND composition IS NOT NULL
    GROUP BY ALL
),
keys AS (
    SELECT client_id, month_year, d.composition AS delivered, c.composition AS recomputed,
           round(abs(d.composition - c.composition), 9) AS gap
    FROM delivered d FULL JOIN comp c USING (client_id, interest_id, month_year)
)
SELECT client_id, month_year, count(delivered) AS delivered, count(recomputed) AS recomputed, count(gap) AS in_both,
       count(*) FILTER (gap <= 0.01) AS confirmed, max(gap) AS largest_gap
FROM keys GROUP BY ALL
