-- Per interest across clients: clients, established clients, rows, composition level, months led.
WITH dated AS (
    SELECT client_id, month, year, make_date(year, month, 1) AS month_year, interest_id,
           composition, index_value, ranking, percentile_ranking
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL
), cur AS (
    SELECT * FROM interest_map WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_modified DESC NULLS LAST) = 1
),
rat AS (SELECT *, composition / nullif(index_value, 0) AS ratio FROM dated),
lead AS (
    SELECT DISTINCT r.client_id, r.month_year, r.interest_id, r.ratio
    FROM rat r JOIN cur c ON c.id = r.interest_id WHERE r.ratio IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY r.client_id, r.month_year ORDER BY r.ratio DESC) = 1
), im AS (
    SELECT client_id, interest_id, count(DISTINCT month_year) AS total_months, count(*) AS n_rows
    FROM dated WHERE interest_id IS NOT NULL GROUP BY client_id, interest_id
),
s AS (SELECT interest_id, count(*) AS clients, count(*) FILTER (WHERE total_months >= 6) AS est FROM im GROUP BY ALL),
m AS (SELECT interest_id, count(*) AS n_rows, avg(composition) AS mean_c, max(composition) AS max_c
      FROM dated WHERE interest_id IS NOT NULL GROUP BY ALL),
l AS (SELECT interest_id, count(*) AS led FROM lead GROUP BY ALL)
SELECT s.interest_id, cur.interest_name, s.clients::BIGINT AS clients, s.est::BIGINT AS established_clients,
       m.n_rows::BIGINT AS rows, m.mean_c AS mean_composition, m.max_c AS max_composition,
       coalesce(l.led, 0)::BIGINT AS leader_months
FROM s JOIN m ON s.interest_id = m.interest_id
LEFT JOIN cur ON cur.id = s.interest_id LEFT JOIN l ON l.interest_id = s.interest_id
