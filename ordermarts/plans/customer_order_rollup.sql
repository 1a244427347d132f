WITH by_orders AS (
  SELECT o_custkey AS customer_key, count(DISTINCT o_orderkey) AS total_orders,
         min(o_orderdate) AS first_order_date, max(o_orderdate) AS last_order_date,
         count(DISTINCT year(o_orderdate)) AS years_active,
         count(DISTINCT month(o_orderdate)) AS months_active
  FROM order_headers GROUP BY o_custkey
), by_lines AS (
  SELECT h.o_custkey AS customer_key, count(l.l_linenumber) AS total_line_items,
         sum(l.l_quantity) AS qty, sum(l.l_extendedprice) AS gross,
         sum(l.l_extendedprice * l.l_discount) AS disc,
         sum(l.l_extendedprice * (1 - l.l_discount)) AS net,
         sum(l.l_extendedprice * (1 - l.l_discount) * l.l_tax) AS tax,
         count(DISTINCT l.l_partkey) AS unique_products_ordered,
         count(DISTINCT l.l_suppkey) AS unique_suppliers_used,
         count(*) FILTER (WHERE l.l_returnflag = 'R') AS total_returned_lines,
         count(*) FILTER (WHERE l.l_linestatus = 'F') AS total_filled_lines
  FROM order_lines l JOIN order_headers h ON l.l_orderkey = h.o_orderkey
  GROUP BY h.o_custkey
), j AS (
  SELECT o.*, coalesce(b.total_line_items, 0) AS total_line_items, b.qty, b.gross, b.disc, b.net, b.tax,
         coalesce(b.unique_products_ordered, 0) AS unique_products_ordered,
         coalesce(b.unique_suppliers_used, 0) AS unique_suppliers_used,
         coalesce(b.total_returned_lines, 0) AS total_returned_lines,
         coalesce(b.total_filled_lines, 0) AS total_filled_lines
  FROM by_orders o LEFT JOIN by_lines b ON o.customer_key IS NOT DISTINCT FROM b.customer_key
)
SELECT customer_key, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(total_line_items AS BIGINT) AS total_line_items,
       CAST(qty AS DOUBLE) AS total_quantity_ordered, CAST(gross AS DOUBLE) AS total_gross_revenue,
       CAST(disc AS DOUBLE) AS total_discount_amount, CAST(net AS DOUBLE) AS total_net_revenue,
       CAST(tax AS DOUBLE) AS total_tax_amount,
       CAST(unique_products_ordered AS BIGINT) AS unique_products_ordered,
       CAST(unique_suppliers_used AS BIGINT) AS unique_suppliers_used,
       CAST(total_returned_lines AS BIGINT) AS total_returned_lines,
       CAST(total_filled_lines AS BIGINT) AS total_filled_lines,
       first_order_date, last_order_date, CAST(years_active AS BIGINT) AS years_active,
       CAST(months_active AS BIGINT) AS months_active,
       CASE WHEN total_orders > 0 THEN CAST(gross AS DOUBLE) / total_orders END AS avg_order_value,
       CASE WHEN total_line_items > 0 THEN CAST(total_returned_lines AS DOUBLE) / total_line_items END AS customer_return_rate,
       CASE WHEN total_line_items > 0 THEN CAST(total_filled_lines AS DOUBLE) / total_line_items END AS customer_fill_rate,
       CASE WHEN gross > 500000 THEN 'Platinum Customer' WHEN gross > 200000 THEN 'Gold Customer'
            WHEN gross > 100000 THEN 'Silver Customer' WHEN gross > 50000 THEN 'Bronze Customer'
            ELSE 'Standard Customer' END AS customer_tier,
       CASE WHEN total_orders > 20 THEN 'Frequent Buyer' WHEN total_orders > 10 THEN 'Regular Buyer'
            WHEN total_orders > 5 THEN 'Occasional Buyer' ELSE 'Infrequent Buyer' END AS frequency_tier,
       coalesce(years_active > 2, false) AS is_long_term_customer
FROM j
