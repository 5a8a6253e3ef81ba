-- Per client with erasure requests and table, what the requests cover and what is left.
WITH requests AS (
    SELECT client_id, customer_id, max(removed_at) AS until FROM former_audience
    WHERE lower(trim(reason)) = 'erasure' AND customer_id IS NOT NULL GROUP BY ALL
), held AS (
    SELECT 'interest_events' AS table_name, e.client_id, e.customer_id, coalesce(event_ts < until, false) AS erased
    FROM interest_events e LEFT JOIN requests USING (client_id, customer_id)
    UNION ALL SELECT 'client_audience', a.client_id, a.customer_id, coalesce(added_at < until, false)
    FROM client_audience a LEFT JOIN requests USING (client_id, customer_id)
    UNION ALL SELECT 'former_audience', f.client_id, f.customer_id, coalesce(removed_at <= until, false)
    FROM former_audience f LEFT JOIN requests USING (client_id, customer_id)
), tables AS (
    SELECT DISTINCT client_id, unnest(['interest_events', 'client_audience', 'former_audience']) AS table_name FROM requests
)
SELECT client_id, table_name, count(DISTINCT customer_id) FILTER (erased) AS erased_customers,
       count(*) FILTER (erased) AS erased_rows, count(*) FILTER (NOT erased) AS remaining_rows
FROM tables LEFT JOIN held USING (client_id, table_name) GROUP BY ALL
