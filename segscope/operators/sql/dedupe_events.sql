-- One row per event id: the copy received first.
SELECT event_id, client_id, customer_id, interest_id, event_ts, received_ts, source
FROM interest_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
