-- Hourly counts per client and channel of events first received within an hour of the window's end.
WITH first AS (
    SELECT * FROM interest_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
),
w AS (
    SELECT event_id, client_id,
           CASE WHEN lower(trim(source)) IS NULL OR lower(trim(source)) = '' THEN 'unknown'
                WHEN lower(trim(source)) = 'e-mail' THEN 'email' ELSE lower(trim(source)) END AS source,
           to_timestamp(((epoch_us(event_ts) // 3600000000) * 3600)::DOUBLE) AS window_start, received_ts
    FROM first
)
SELECT client_id, source, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*)::BIGINT AS events
FROM w WHERE received_ts <= window_start + INTERVAL 2 HOUR
GROUP BY ALL
