-- The clean table of the ingest: usable events, each id once at its first delivery.
SELECT event_id, client_id, customer_id, interest_id, event_ts, received_ts, source
FROM interest_events
WHERE customer_id IS NOT NULL AND interest_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
