WITH years AS (
  SELECT p_brand AS brand, CAST(year(o_orderdate) AS INTEGER) AS y, CAST(sum(l_quantity) AS DOUBLE) AS q,
         CAST(sum(l_extendedprice) AS DOUBLE) AS g, CAST(sum(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS n
  FROM order_lines JOIN order_headers ON o_orderkey = l_orderkey LEFT JOIN parts ON p_partkey = l_partkey
  GROUP BY 1, 2
), both_years AS (
  SELECT a.*, b.q AS q0, b.g AS g0, b.n AS n0, a.q > 0 AND a.g > 0 AND b.q > 0 AND b.g > 0 AS known
  FROM years a LEFT JOIN years b ON b.brand IS NOT DISTINCT FROM a.brand AND b.y = a.y - 1
)
SELECT brand, y AS order_year, q AS quantity, n AS net_revenue,
       CASE WHEN known THEN n - n0 END AS revenue_change,
       CASE WHEN known THEN (q - q0) * (g0 / q0) * (n0 / g0) END AS volume_effect,
       CASE WHEN known THEN q * (g / q - g0 / q0) * (n0 / g0) END AS price_effect,
       CASE WHEN known THEN q * (g / q) * (n / g - n0 / g0) END AS discount_effect
FROM both_years
