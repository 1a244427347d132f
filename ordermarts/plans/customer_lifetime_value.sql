WITH per_order AS (
  SELECT h.o_orderkey AS order_key, h.o_custkey AS customer_key,
         (SELECT sum(l.l_extendedprice * (1 - l.l_discount)) FROM order_lines l
          WHERE l.l_orderkey = h.o_orderkey) AS net
  FROM order_headers h
), c AS (
  SELECT customer_key, CAST(sum(net) AS DOUBLE) AS total_revenue, count(order_key) AS total_orders
  FROM per_order GROUP BY customer_key
), d AS (
  SELECT *, total_revenue / CAST(total_orders AS DOUBLE) AS avg_order_value,
         total_orders / 2.0 AS orders_per_year
  FROM c
), e AS (
  SELECT *, avg_order_value * orders_per_year * 2.0 AS simple_clv FROM d
)
SELECT customer_key, total_revenue, CAST(total_orders AS BIGINT) AS total_orders, avg_order_value,
       orders_per_year, simple_clv,
       CASE WHEN total_revenue < 10000 THEN 'Bronze' WHEN total_revenue < 50000 THEN 'Silver'
            WHEN total_revenue < 100000 THEN 'Gold' ELSE 'Platinum' END AS customer_tier,
       CASE WHEN simple_clv < 5000 THEN 'Low Value' WHEN simple_clv < 20000 THEN 'Medium Value'
            WHEN simple_clv < 50000 THEN 'High Value' ELSE 'Premium Value' END AS value_category,
       total_revenue > 50000 AS is_high_value, total_orders > 5 AS is_frequent,
       avg_order_value > 1000 AS is_high_aov, total_revenue * 0.2 AS estimated_profit,
       20.0 AS profit_margin_pct, avg_order_value AS revenue_per_order,
       total_revenue / 2.0 AS revenue_per_year
FROM e
