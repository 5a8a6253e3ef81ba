-- Per client and month of first activity: customers still active in each later month.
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
act AS (SELECT DISTINCT client_id, customer_id, month_year FROM listed),
born AS (SELECT client_id, customer_id, min(month_year) AS cohort_month FROM act GROUP BY ALL),
cohorts AS (SELECT client_id, cohort_month, count(*) AS cohort_size FROM born GROUP BY ALL),
months AS (SELECT unnest(generate_series(DATE '2023-03-01', DATE '2024-04-01', INTERVAL 1 MONTH))::DATE AS month_year)
SELECT c.client_id, c.cohort_month, m.month_year, c.cohort_size::BIGINT AS cohort_size,
       count(a.customer_id)::BIGINT AS active_customers,
       100.0::DOUBLE * count(a.customer_id) / c.cohort_size AS retained_percent
FROM cohorts c JOIN months m ON m.month_year >= c.cohort_month
JOIN born b ON b.client_id = c.client_id AND b.cohort_month = c.cohort_month
LEFT JOIN act a ON a.client_id = b.client_id AND a.customer_id = b.customer_id AND a.month_year = m.month_year
GROUP BY c.client_id, c.cohort_month, m.month_year, c.cohort_size
