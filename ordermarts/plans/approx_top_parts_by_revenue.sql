WITH p AS (
  SELECT l_partkey AS part_key, CAST(sum(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS approx_net_revenue
  FROM order_lines GROUP BY l_partkey
)
SELECT CAST(row_number() OVER (ORDER BY approx_net_revenue DESC NULLS LAST, part_key) AS INTEGER) AS rank,
       part_key, approx_net_revenue
FROM p ORDER BY approx_net_revenue DESC NULLS LAST, part_key LIMIT 20
