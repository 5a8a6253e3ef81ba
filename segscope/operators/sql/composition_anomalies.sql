-- Months whose composition is far from the line through the interest's other months.
WITH keys AS (
    SELECT client_id, interest_id, make_date(year, month, 1) AS month_year, year * 12.0 + month - 24279 AS t,
           max(composition) AS composition
    FROM interest_metrics
    WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL AND interest_id IS NOT NULL
    GROUP BY client_id, interest_id, year, month HAVING max(composition) IS NOT NULL
),
others AS (
    SELECT a.client_id, a.interest_id, a.month_year, a.composition, a.t, count(*) - 2 AS freedom,
           regr_intercept(b.composition, b.t) + regr_slope(b.composition, b.t) * a.t AS expected,
           regr_syy(b.composition, b.t) - regr_sxy(b.composition, b.t) ^ 2 / regr_sxx(b.composition, b.t) AS squares,
           sqrt(1 + 1 / count(*) + (a.t - avg(b.t)) ^ 2 / regr_sxx(b.composition, b.t)) AS reach
    FROM keys a JOIN keys b ON a.client_id IS NOT DISTINCT FROM b.client_id AND a.interest_id = b.interest_id AND a.t <> b.t
    GROUP BY a.client_id, a.interest_id, a.month_year, a.composition, a.t HAVING count(*) >= 3
),
judged AS (
    SELECT *, composition - expected AS residual,
           (composition - expected) / reach / greatest(sqrt(greatest(squares, 0) / freedom), 0.01 * abs(expected), 1e-9) AS d
    FROM others
),
scored AS (
    SELECT *, sign(d) * sqrt(freedom * ln(1 + d * d / freedom)) * (8 * freedom + 1) / (8 * freedom + 3) AS z_score FROM judged
)
SELECT client_id, interest_id, month_year, composition, expected, residual, z_score FROM scored WHERE abs(z_score) > 3
