-- Distinct listed customers per client, interest (or any interest) and month, quarter, year or the whole span.
WITH first AS (
    SELECT * FROM interest_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
), lists AS (
    SELECT DISTINCT client_id, customer_id FROM client_audience WHERE customer_id IS NOT NULL
), sizes AS (
    SELECT client_id, count(*) AS list_size FROM lists GROUP BY client_id
), touches AS (
    SELECT client_id, customer_id, interest_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day
    FROM first SEMI JOIN lists USING (client_id, customer_id)
    WHERE interest_id IS NOT NULL AND day BETWEEN DATE '2023-03-01' AND DATE '2024-04-30'
), placed AS (
    SELECT client_id, customer_id, interest_id, 'month' AS period_type, CAST(date_trunc('month', day) AS DATE) AS period_start FROM touches
    UNION ALL SELECT client_id, customer_id, interest_id, 'quarter', CAST(date_trunc('quarter', day) AS DATE) FROM touches
    UNION ALL SELECT client_id, customer_id, interest_id, 'year', CAST(date_trunc('year', day) AS DATE) FROM touches
    UNION ALL SELECT client_id, customer_id, interest_id, 'all', DATE '2023-03-01' FROM touches
), reached AS (
    SELECT client_id, interest_id, period_type, period_start, count(DISTINCT customer_id) AS reach FROM placed GROUP BY ALL
    UNION ALL SELECT client_id, NULL, period_type, period_start, count(DISTINCT customer_id) FROM placed GROUP BY ALL
)
SELECT client_id, interest_id, period_type, period_start, reach, 100.0::DOUBLE * reach / list_size AS composition
FROM reached JOIN sizes USING (client_id)
