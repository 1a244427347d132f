WITH cal AS (
  SELECT CAST(DATE '1990-01-01' + CAST(i AS INTEGER) AS DATE) AS d FROM range(10000) t(i)
), geo AS (
  SELECT c.c_custkey, n.n_nationkey, n.n_name, r.r_regionkey, r.r_name, c.c_name, c.c_address,
         c.c_phone, c.c_acctbal, lower(c.c_mktsegment) AS segment
  FROM customers c
  LEFT JOIN nations n ON c.c_nationkey = n.n_nationkey
  LEFT JOIN regions r ON n.n_regionkey = r.r_regionkey
), by_orders AS (
  SELECT o_custkey AS customer_key, count(DISTINCT o_orderkey) AS orders,
         min(o_orderdate) AS first_order_date, max(o_orderdate) AS last_order_date,
         count(DISTINCT year(o_orderdate)) AS years, count(DISTINCT month(o_orderdate)) AS months
  FROM order_headers GROUP BY o_custkey
), by_lines AS (
  SELECT h.o_custkey AS customer_key, count(l.l_linenumber) AS lines, sum(l.l_quantity) AS qty,
         sum(l.l_extendedprice) AS gross, sum(l.l_extendedprice * l.l_discount) AS disc,
         sum(l.l_extendedprice * (1 - l.l_discount)) AS net,
         sum(l.l_extendedprice * (1 - l.l_discount) * l.l_tax) AS tax,
         CAST(sum(l.l_quantity) AS DOUBLE) / count(l.l_quantity) AS avg_quantity_per_line,
         CAST(sum(l.l_extendedprice) AS DOUBLE) / count(l.l_extendedprice) AS avg_revenue_per_line,
         count(DISTINCT l.l_partkey) AS parts, count(DISTINCT l.l_suppkey) AS supps,
         count(*) FILTER (WHERE l.l_returnflag = 'R') AS returned,
         count(*) FILTER (WHERE l.l_linestatus = 'F') AS filled
  FROM order_lines l JOIN order_headers h ON l.l_orderkey = h.o_orderkey GROUP BY h.o_custkey
), c AS (
  SELECT o.*, coalesce(b.lines, 0) AS lines, b.qty, b.gross, b.disc, b.net, b.tax,
         b.avg_quantity_per_line, b.avg_revenue_per_line, coalesce(b.parts, 0) AS parts,
         coalesce(b.supps, 0) AS supps, coalesce(b.returned, 0) AS returned,
         coalesce(b.filled, 0) AS filled,
         CASE WHEN coalesce(b.lines, 0) > 0 THEN CAST(b.returned AS DOUBLE) / b.lines END AS return_rate,
         CASE WHEN coalesce(b.lines, 0) > 0 THEN CAST(b.filled AS DOUBLE) / b.lines END AS fill_rate
  FROM by_orders o LEFT JOIN by_lines b ON o.customer_key IS NOT DISTINCT FROM b.customer_key
)
SELECT CAST(row_number() OVER (ORDER BY c.customer_key NULLS FIRST) AS BIGINT) AS customer_summary_fact_key,
       c.customer_key, g.n_nationkey AS nation_key, g.r_regionkey AS region_key,
       f.d AS first_order_date_key, l.d AS last_order_date_key, g.c_name AS customer_name,
       g.c_address AS customer_address, g.c_phone AS customer_phone, g.c_acctbal AS account_balance,
       g.segment AS customer_segment, g.n_name AS customer_nation, g.r_name AS customer_region,
       CAST(c.orders AS BIGINT) AS total_orders, CAST(c.lines AS BIGINT) AS total_line_items,
       CAST(c.qty AS DOUBLE) AS total_quantity_ordered, CAST(c.gross AS DOUBLE) AS total_gross_revenue,
       CAST(c.disc AS DOUBLE) AS total_discount_amount, CAST(c.net AS DOUBLE) AS total_net_revenue,
       CAST(c.tax AS DOUBLE) AS total_tax_amount, CAST(c.parts AS BIGINT) AS unique_products_ordered,
       CAST(c.supps AS BIGINT) AS unique_suppliers_used, CAST(c.returned AS BIGINT) AS total_returned_lines,
       CAST(c.filled AS BIGINT) AS total_filled_lines, c.first_order_date, c.last_order_date,
       c.avg_quantity_per_line, c.avg_revenue_per_line, CAST(c.years AS BIGINT) AS years_active,
       CAST(c.months AS BIGINT) AS months_active,
       CASE WHEN c.orders > 0 THEN CAST(c.gross AS DOUBLE) / c.orders END AS avg_order_value,
       CASE WHEN c.orders > 0 THEN CAST(c.qty AS DOUBLE) / c.orders END AS avg_order_quantity,
       CASE WHEN c.lines > 0 THEN CAST(c.qty AS DOUBLE) / c.lines END AS avg_quantity_per_line_item,
       CASE WHEN c.lines > 0 THEN CAST(c.gross AS DOUBLE) / c.lines END AS avg_revenue_per_line_item,
       CASE WHEN c.gross > 0 THEN CAST(c.disc AS DOUBLE) / CAST(c.gross AS DOUBLE) END AS customer_discount_rate,
       c.return_rate AS customer_return_rate, c.fill_rate AS customer_fill_rate,
       CASE WHEN c.years > 0 THEN CAST(c.orders AS DOUBLE) / c.years END AS orders_per_year,
       CASE WHEN c.years > 0 THEN CAST(c.gross AS DOUBLE) / c.years END AS revenue_per_year,
       CASE WHEN c.gross > 500000 THEN 'Platinum Customer' WHEN c.gross > 200000 THEN 'Gold Customer'
            WHEN c.gross > 100000 THEN 'Silver Customer' WHEN c.gross > 50000 THEN 'Bronze Customer'
            ELSE 'Standard Customer' END AS customer_tier,
       CASE WHEN c.qty > 1000 THEN 'High Volume' WHEN c.qty > 500 THEN 'Medium Volume'
            WHEN c.qty > 100 THEN 'Low Volume' ELSE 'Minimal Volume' END AS volume_tier,
       CASE WHEN c.orders > 20 THEN 'Frequent Buyer' WHEN c.orders > 10 THEN 'Regular Buyer'
            WHEN c.orders > 5 THEN 'Occasional Buyer' ELSE 'Infrequent Buyer' END AS frequency_tier,
       CASE WHEN c.parts > 20 THEN 'Diverse Portfolio' WHEN c.parts > 10 THEN 'Varied Portfolio'
            WHEN c.parts > 5 THEN 'Moderate Portfolio' ELSE 'Limited Portfolio' END AS portfolio_tier,
       coalesce(c.qty > 300, false) AS is_large_volume_customer,
       coalesce(c.gross > 100000, false) AS is_high_value_customer,
       coalesce(c.return_rate > 0.1, false) AS has_high_return_rate,
       coalesce(c.fill_rate < 0.8, false) AS has_low_fill_rate,
       coalesce(c.years > 2, false) AS is_long_term_customer
FROM c
LEFT JOIN geo g ON c.customer_key = g.c_custkey
LEFT JOIN cal f ON c.first_order_date = f.d
LEFT JOIN cal l ON c.last_order_date = l.d
