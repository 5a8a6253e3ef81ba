-- Per client and UTC event month: late, after-close, early and redelivered events.
WITH e AS (
    SELECT event_id, any_value(client_id) AS client_id, any_value(event_ts) AS event_ts,
           min(received_ts) AS received_ts, count(*) AS copies
    FROM interest_events GROUP BY event_id
)
SELECT client_id, date_trunc('month', make_timestamp(epoch_us(event_ts)))::DATE AS month_year,
       count(*)::BIGINT AS events,
       count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(event_ts) > 3600000000)::BIGINT AS late_1h,
       count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(event_ts) > 86400000000)::BIGINT AS late_1d,
       count(*) FILTER (WHERE date_trunc('month', make_timestamp(epoch_us(received_ts)))
                             > date_trunc('month', make_timestamp(epoch_us(event_ts))))::BIGINT AS after_close,
       count(*) FILTER (WHERE received_ts < event_ts)::BIGINT AS early,
       count(*) FILTER (WHERE copies > 1)::BIGINT AS redelivered
FROM e GROUP BY ALL
