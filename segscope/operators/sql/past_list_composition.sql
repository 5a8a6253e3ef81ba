-- Reach and composition per client, interest and month, on the customer list of that month's end and on today's.
WITH first AS (
    SELECT * FROM interest_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
), touches AS (
    SELECT DISTINCT client_id, customer_id, interest_id, date_trunc('month', make_timestamp(epoch_us(event_ts)))::DATE AS month_year
    FROM first
    WHERE interest_id IS NOT NULL
      AND make_timestamp(epoch_us(event_ts))::DATE BETWEEN DATE '2023-03-01' AND DATE '2024-04-30'
), months AS (
    SELECT m::DATE AS month_year, (m + INTERVAL 1 MONTH)::TIMESTAMPTZ AS month_end
    FROM range(TIMESTAMP '2023-03-01', TIMESTAMP '2024-05-01', INTERVAL 1 MONTH) r(m)
), past AS (
    SELECT client_id, customer_id, month_year FROM client_audience JOIN months ON added_at < month_end
    UNION SELECT client_id, customer_id, month_year FROM former_audience JOIN months ON added_at < month_end AND removed_at >= month_end
), today AS (
    SELECT DISTINCT client_id, customer_id FROM client_audience
), past_sizes AS (
    SELECT client_id, month_year, count(customer_id) AS n FROM past GROUP BY ALL
), today_sizes AS (
    SELECT client_id, count(customer_id) AS n FROM today GROUP BY ALL
), reach AS (
    SELECT t.client_id, t.interest_id, t.month_year, count(p.customer_id) AS past_reach, count(l.customer_id) AS today_reach
    FROM touches t LEFT JOIN past p USING (client_id, customer_id, month_year) LEFT JOIN today l USING (client_id, customer_id)
    GROUP BY ALL HAVING past_reach + today_reach > 0
)
SELECT r.client_id, r.interest_id, r.month_year,
       past_reach, coalesce(p.n, 0) AS past_list_size, 100.0::DOUBLE * past_reach / nullif(p.n, 0) AS past_composition,
       today_reach, coalesce(l.n, 0) AS today_list_size, 100.0::DOUBLE * today_reach / nullif(l.n, 0) AS today_composition
FROM reach r LEFT JOIN past_sizes p USING (client_id, month_year) LEFT JOIN today_sizes l USING (client_id)
