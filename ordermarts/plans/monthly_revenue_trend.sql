WITH lines AS (
  SELECT l_orderkey, sum(l_extendedprice * (1 - l_discount)) AS net FROM order_lines GROUP BY 1
), months AS (
  SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month, r_name AS customer_region,
         count(*) AS total_orders, coalesce(sum(net), 0) AS net
  FROM order_headers
  LEFT JOIN customers ON c_custkey = o_custkey
  LEFT JOIN nations ON n_nationkey = c_nationkey
  LEFT JOIN regions ON r_regionkey = n_regionkey
  LEFT JOIN lines ON l_orderkey = o_orderkey
  GROUP BY 1, 2
)
SELECT a.order_month, a.customer_region, a.total_orders, CAST(a.net AS DOUBLE) AS net_revenue,
       CAST((SELECT sum(b.net) FROM months b WHERE b.customer_region IS NOT DISTINCT FROM a.customer_region
             AND year(b.order_month) = year(a.order_month) AND b.order_month <= a.order_month) AS DOUBLE) AS revenue_year_to_date,
       CAST(c.net AS DOUBLE) AS revenue_year_ago,
       CASE WHEN c.net > 0 THEN CAST(a.net AS DOUBLE) / CAST(c.net AS DOUBLE) - 1 END AS growth_rate
FROM months a
LEFT JOIN months c ON c.customer_region IS NOT DISTINCT FROM a.customer_region
                  AND c.order_month = a.order_month - INTERVAL 12 MONTH
