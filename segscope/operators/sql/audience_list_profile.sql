-- Per client: list rows, null customers, list size, repeated and shared customers.
WITH pc AS (
    SELECT client_id, customer_id, count(*) AS n FROM client_audience WHERE customer_id IS NOT NULL GROUP BY ALL
),
sh AS (SELECT customer_id, count(*) AS clients FROM pc GROUP BY ALL),
l AS (
    SELECT pc.client_id, count(*) AS list_size, count(*) FILTER (WHERE pc.n > 1) AS repeated,
           count(*) FILTER (WHERE sh.clients > 1) AS shared
    FROM pc JOIN sh ON pc.customer_id = sh.customer_id GROUP BY ALL
),
r AS (SELECT client_id, count(*) AS n_rows, count(*) FILTER (WHERE customer_id IS NULL) AS nulls FROM client_audience GROUP BY ALL)
SELECT r.client_id, r.n_rows::BIGINT AS rows, r.nulls::BIGINT AS null_customers,
       coalesce(l.list_size, 0)::BIGINT AS list_size, coalesce(l.repeated, 0)::BIGINT AS repeated_customers,
       coalesce(l.shared, 0)::BIGINT AS shared_customers
FROM r LEFT JOIN l ON r.client_id = l.client_id
