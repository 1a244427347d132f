WITH cal AS (
  SELECT CAST(DATE '1990-01-01' + CAST(i AS INTEGER) AS DATE) AS d FROM range(10000) t(i)
), sgeo AS (
  SELECT s.s_suppkey, n.n_nationkey, n.n_name, r.r_regionkey, r.r_name, s.s_name, s.s_address,
         s.s_phone, s.s_acctbal
  FROM suppliers s
  LEFT JOIN nations n ON s.s_nationkey = n.n_nationkey
  LEFT JOIN regions r ON n.n_regionkey = r.r_regionkey
), sales AS (
  SELECT l.l_suppkey AS supplier_key, count(DISTINCT l.l_orderkey) AS orders,
         count(l.l_linenumber) AS lines, sum(l.l_quantity) AS qty, sum(l.l_extendedprice) AS gross,
         sum(l.l_extendedprice * l.l_discount) AS disc, sum(l.l_extendedprice * (1 - l.l_discount)) AS net,
         sum(l.l_extendedprice * (1 - l.l_discount) * l.l_tax) AS tax,
         CAST(sum(l.l_quantity) AS DOUBLE) / count(l.l_quantity) AS avg_quantity_per_line,
         CAST(sum(l.l_extendedprice) AS DOUBLE) / count(l.l_extendedprice) AS avg_revenue_per_line,
         count(DISTINCT l.l_partkey) AS parts, count(DISTINCT h.o_custkey) AS customers,
         count(*) FILTER (WHERE l.l_returnflag = 'R') AS returned,
         count(*) FILTER (WHERE l.l_linestatus = 'F') AS filled,
         min(h.o_orderdate) AS first_order_date, max(h.o_orderdate) AS last_order_date,
         count(DISTINCT year(h.o_orderdate)) AS years, count(DISTINCT month(h.o_orderdate)) AS months
  FROM order_lines l LEFT JOIN order_headers h ON l.l_orderkey = h.o_orderkey
  GROUP BY l.l_suppkey
), inv AS (
  SELECT ps_suppkey AS supplier_key, count(DISTINCT ps_partkey) AS available_parts,
         sum(CAST(ps_availqty AS BIGINT)) AS available_qty,
         CAST(sum(ps_supplycost) AS DOUBLE) / count(ps_supplycost) AS avg_supply_cost,
         CAST(min(ps_supplycost) AS DOUBLE) AS min_supply_cost,
         CAST(max(ps_supplycost) AS DOUBLE) AS max_supply_cost,
         CAST(sum(ps_availqty * ps_supplycost) AS DOUBLE) AS total_inventory_value
  FROM partsupp GROUP BY ps_suppkey
), s AS (
  SELECT sales.*, inv.available_parts, inv.available_qty, inv.avg_supply_cost, inv.min_supply_cost,
         inv.max_supply_cost, inv.total_inventory_value,
         CASE WHEN sales.lines > 0 THEN CAST(sales.returned AS DOUBLE) / sales.lines END AS return_rate,
         CASE WHEN sales.lines > 0 THEN CAST(sales.filled AS DOUBLE) / sales.lines END AS fill_rate
  FROM sales LEFT JOIN inv ON sales.supplier_key = inv.supplier_key
)
SELECT CAST(row_number() OVER (ORDER BY s.supplier_key NULLS FIRST) AS BIGINT) AS supplier_summary_fact_key,
       s.supplier_key, g.n_nationkey AS nation_key, g.r_regionkey AS region_key,
       f.d AS first_order_date_key, l.d AS last_order_date_key, g.s_name AS supplier_name,
       g.s_address AS supplier_address, g.s_phone AS supplier_phone, g.s_acctbal AS account_balance,
       g.n_name AS supplier_nation, g.r_name AS supplier_region,
       CAST(s.orders AS BIGINT) AS total_orders, CAST(s.lines AS BIGINT) AS total_line_items,
       CAST(s.qty AS DOUBLE) AS total_quantity_supplied, CAST(s.gross AS DOUBLE) AS total_gross_revenue,
       CAST(s.disc AS DOUBLE) AS total_discount_amount, CAST(s.net AS DOUBLE) AS total_net_revenue,
       CAST(s.tax AS DOUBLE) AS total_tax_amount, CAST(s.parts AS BIGINT) AS unique_products_supplied,
       CAST(s.customers AS BIGINT) AS unique_customers_served,
       CAST(s.returned AS BIGINT) AS total_returned_lines, CAST(s.filled AS BIGINT) AS total_filled_lines,
       s.first_order_date, s.last_order_date, s.avg_quantity_per_line, s.avg_revenue_per_line,
       CAST(s.years AS BIGINT) AS years_active, CAST(s.months AS BIGINT) AS months_active,
       CAST(s.available_parts AS BIGINT) AS total_products_available,
       CAST(s.available_qty AS BIGINT) AS total_available_quantity, s.avg_supply_cost, s.min_supply_cost,
       s.max_supply_cost, s.total_inventory_value,
       CASE WHEN s.orders > 0 THEN CAST(s.gross AS DOUBLE) / s.orders END AS avg_order_value,
       CASE WHEN s.orders > 0 THEN CAST(s.qty AS DOUBLE) / s.orders END AS avg_order_quantity,
       CASE WHEN s.lines > 0 THEN CAST(s.qty AS DOUBLE) / s.lines END AS avg_quantity_per_line_item,
       CASE WHEN s.lines > 0 THEN CAST(s.gross AS DOUBLE) / s.lines END AS avg_revenue_per_line_item,
       CASE WHEN s.gross > 0 THEN CAST(s.disc AS DOUBLE) / CAST(s.gross AS DOUBLE) END AS supplier_discount_rate,
       s.return_rate AS supplier_return_rate, s.fill_rate AS supplier_fill_rate,
       CASE WHEN s.years > 0 THEN CAST(s.orders AS DOUBLE) / s.years END AS orders_per_year,
       CASE WHEN s.years > 0 THEN CAST(s.gross AS DOUBLE) / s.years END AS revenue_per_year,
       CASE WHEN s.available_parts > 0 THEN CAST(s.parts AS DOUBLE) / s.available_parts END AS product_utilization_rate,
       CASE WHEN s.gross > 1000000 THEN 'Platinum Supplier' WHEN s.gross > 500000 THEN 'Gold Supplier'
            WHEN s.gross > 200000 THEN 'Silver Supplier' WHEN s.gross > 100000 THEN 'Bronze Supplier'
            ELSE 'Standard Supplier' END AS supplier_tier,
       CASE WHEN s.qty > 5000 THEN 'High Volume' WHEN s.qty > 2000 THEN 'Medium Volume'
            WHEN s.qty > 500 THEN 'Low Volume' ELSE 'Minimal Volume' END AS volume_tier,
       CASE WHEN s.orders > 50 THEN 'Frequent Supplier' WHEN s.orders > 20 THEN 'Regular Supplier'
            WHEN s.orders > 10 THEN 'Occasional Supplier' ELSE 'Infrequent Supplier' END AS frequency_tier,
       CASE WHEN s.parts > 20 THEN 'Diverse Portfolio' WHEN s.parts > 10 THEN 'Varied Portfolio'
            WHEN s.parts > 5 THEN 'Moderate Portfolio' ELSE 'Limited Portfolio' END AS portfolio_tier,
       CASE WHEN s.customers > 20 THEN 'Wide Customer Base' WHEN s.customers > 10 THEN 'Moderate Customer Base'
            WHEN s.customers > 5 THEN 'Limited Customer Base' ELSE 'Narrow Customer Base' END AS customer_reach_tier,
       coalesce(s.qty > 1000, false) AS is_high_volume_supplier,
       coalesce(s.gross > 500000, false) AS is_high_value_supplier,
       coalesce(s.return_rate > 0.1, false) AS has_high_return_rate,
       coalesce(s.fill_rate < 0.8, false) AS has_low_fill_rate,
       coalesce(s.years > 2, false) AS is_long_term_supplier,
       coalesce(s.customers > 10, false) AS has_broad_customer_base
FROM s
LEFT JOIN sgeo g ON s.supplier_key = g.s_suppkey
LEFT JOIN cal f ON s.first_order_date = f.d
LEFT JOIN cal l ON s.last_order_date = l.d
