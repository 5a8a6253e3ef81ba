-- Each market segment's products whose best month is among the ten weakest (Bottom) or strongest (Top).
WITH sales AS (
    SELECT c_mktsegment, p_partkey, p_name, CAST(date_trunc('month', o_orderdate) AS DATE) AS month_year,
           round(sum(l_extendedprice), 2) AS sales
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey JOIN part ON p_partkey = l_partkey
    WHERE c_mktsegment IS NOT NULL AND o_orderdate IS NOT NULL AND l_extendedprice IS NOT NULL
    GROUP BY ALL
), peaks AS (
    SELECT * FROM sales
    QUALIFY count(*) OVER (PARTITION BY c_mktsegment, p_partkey) >= 6
        AND rank() OVER (PARTITION BY c_mktsegment, p_partkey ORDER BY sales DESC) = 1
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY c_mktsegment ORDER BY sales) AS low,
           dense_rank() OVER (PARTITION BY c_mktsegment ORDER BY sales DESC) AS high
    FROM peaks
)
SELECT c_mktsegment, CASE WHEN low <= 10 THEN 'Bottom' ELSE 'Top' END AS category, p_partkey, p_name, month_year, sales
FROM ranked WHERE low <= 10 OR high <= 10
