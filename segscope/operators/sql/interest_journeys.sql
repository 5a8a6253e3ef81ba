-- Per client, customers' moves from one interest to the next: how many, by how many customers, their share and mean days between.
WITH first AS (
    SELECT * FROM interest_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
), steps AS (
    SELECT client_id, customer_id, interest_id AS to_interest, epoch_us(event_ts) AS us,
           lag(interest_id) OVER w AS from_interest, lag(epoch_us(event_ts)) OVER w AS us_before
    FROM first
    WHERE customer_id IS NOT NULL AND interest_id IS NOT NULL
      AND make_timestamp(epoch_us(event_ts))::DATE BETWEEN DATE '2023-03-01' AND DATE '2024-04-30'
    WINDOW w AS (PARTITION BY client_id, customer_id ORDER BY event_ts, event_id)
), pairs AS (
    SELECT client_id, from_interest, to_interest, count(*) AS moves, count(DISTINCT customer_id) AS customers,
           avg((us - us_before)::DOUBLE) / 86400000000 AS mean_days
    FROM steps WHERE from_interest <> to_interest GROUP BY ALL
)
SELECT client_id, from_interest, to_interest, moves, customers,
       100.0::DOUBLE * moves / sum(moves) OVER (PARTITION BY client_id, from_interest) AS share_percent, mean_days
FROM pairs
