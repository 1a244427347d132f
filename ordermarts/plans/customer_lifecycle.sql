WITH by_orders AS (
  SELECT o_custkey AS customer_key, count(DISTINCT o_orderkey) AS total_orders,
         min(o_orderdate) AS first_order_date, max(o_orderdate) AS last_order_date
  FROM order_headers GROUP BY o_custkey
), by_lines AS (
  SELECT h.o_custkey AS customer_key, count(l.l_linenumber) AS lines, sum(l.l_quantity) AS qty,
         sum(l.l_extendedprice * (1 - l.l_discount)) AS net
  FROM order_lines l JOIN order_headers h ON l.l_orderkey = h.o_orderkey GROUP BY h.o_custkey
), as_of AS (SELECT max(o_orderdate) AS as_of FROM order_headers),
j AS (
  SELECT o.*, coalesce(b.lines, 0) AS lines, b.qty, b.net,
         datediff('day', o.first_order_date, o.last_order_date) AS lifespan,
         datediff('day', o.last_order_date, a.as_of) AS days_since
  FROM by_orders o LEFT JOIN by_lines b ON o.customer_key IS NOT DISTINCT FROM b.customer_key
  CROSS JOIN as_of a
), k AS (SELECT *, CAST(lifespan AS DOUBLE) / 365.25 AS years FROM j)
SELECT customer_key, CAST(total_orders AS BIGINT) AS total_orders, CAST(net AS DOUBLE) AS total_net_revenue,
       first_order_date, last_order_date, CAST(lifespan AS INTEGER) AS customer_lifespan_days,
       CASE WHEN total_orders - 1 > 0 THEN CAST(lifespan AS DOUBLE) / (total_orders - 1) END AS avg_days_between_orders,
       CASE WHEN total_orders > 0 THEN CAST(lines AS DOUBLE) / total_orders END AS avg_line_items_per_order,
       CASE WHEN total_orders > 0 THEN CAST(qty AS DOUBLE) / total_orders END AS avg_quantity_per_order,
       CASE WHEN total_orders > 0 THEN CAST(net AS DOUBLE) / total_orders END AS avg_order_value,
       CASE WHEN years > 0 THEN total_orders / years END AS orders_per_year,
       CASE WHEN years > 0 THEN CAST(net AS DOUBLE) / years END AS revenue_per_year,
       CAST(days_since AS INTEGER) AS days_since_last_order,
       CASE WHEN qty > 1000 THEN 'Large Volume' WHEN qty >= 100 THEN 'Medium Volume' ELSE 'Small Volume' END AS volume_category,
       CASE WHEN net > 50000 THEN 'High Value' WHEN net >= 10000 THEN 'Medium Value' ELSE 'Low Value' END AS value_category,
       CASE WHEN total_orders > 10 THEN 'High Frequency' WHEN total_orders >= 3 THEN 'Medium Frequency' ELSE 'Low Frequency' END AS frequency_category,
       CASE WHEN lifespan > 365 THEN 'Long Term' WHEN lifespan >= 90 THEN 'Medium Term' ELSE 'Short Term' END AS loyalty_category,
       coalesce(days_since <= 90, false) AS is_active_customer,
       coalesce(days_since > 180, false) AS is_at_risk_customer,
       coalesce(days_since > 365, false) AS is_churned_customer,
       coalesce(lifespan > 365, false) AS is_loyal_customer,
       coalesce(total_orders > 10, false) AS is_frequent_customer,
       coalesce(net > 50000, false) AS is_high_value_customer
FROM k
