WITH ssi AS (
  WITH sales AS (
    SELECT l.l_suppkey AS supplier_key, count(DISTINCT l.l_orderkey) AS total_orders,
           count(l.l_linenumber) AS total_line_items, sum(l.l_quantity) AS qty,
           sum(l.l_extendedprice) AS gross, sum(l.l_extendedprice * (1 - l.l_discount)) AS net,
           count(DISTINCT l.l_partkey) AS unique_products_supplied,
           count(DISTINCT h.o_custkey) AS unique_customers_served,
           count(*) FILTER (WHERE l.l_returnflag = 'R') AS total_returned_lines,
           min(h.o_orderdate) AS first_order_date, max(h.o_orderdate) AS last_order_date
    FROM order_lines l LEFT JOIN order_headers h ON l.l_orderkey = h.o_orderkey
    GROUP BY l.l_suppkey
  ), inv AS (
    SELECT ps_suppkey AS supplier_key, count(DISTINCT ps_partkey) AS total_products_available,
           sum(CAST(ps_availqty AS BIGINT)) AS total_available_quantity,
           CAST(sum(ps_supplycost) AS DOUBLE) / count(ps_supplycost) AS avg_supply_cost,
           CAST(min(ps_supplycost) AS DOUBLE) AS min_supply_cost,
           CAST(max(ps_supplycost) AS DOUBLE) AS max_supply_cost,
           CAST(sum(ps_availqty * ps_supplycost) AS DOUBLE) AS total_inventory_value
    FROM partsupp GROUP BY ps_suppkey
  )
  SELECT s.supplier_key, CAST(s.total_orders AS BIGINT) AS total_orders,
         CAST(s.total_line_items AS BIGINT) AS total_line_items,
         CAST(s.qty AS DOUBLE) AS total_quantity_supplied, CAST(s.gross AS DOUBLE) AS total_gross_revenue,
         CAST(s.net AS DOUBLE) AS total_net_revenue,
         CAST(s.unique_products_supplied AS BIGINT) AS unique_products_supplied,
         CAST(s.unique_customers_served AS BIGINT) AS unique_customers_served,
         CAST(s.total_returned_lines AS BIGINT) AS total_returned_lines,
         s.first_order_date, s.last_order_date,
         CAST(i.total_products_available AS BIGINT) AS total_products_available,
         CAST(i.total_available_quantity AS BIGINT) AS total_available_quantity,
         i.avg_supply_cost, i.min_supply_cost, i.max_supply_cost, i.total_inventory_value,
         CASE WHEN s.total_line_items > 0 THEN CAST(s.total_returned_lines AS DOUBLE) / s.total_line_items END AS supplier_return_rate,
         CASE WHEN i.total_products_available > 0 THEN CAST(s.unique_products_supplied AS DOUBLE) / i.total_products_available END AS product_utilization_rate,
         CASE WHEN s.gross > 1000000 THEN 'Platinum Supplier' WHEN s.gross > 500000 THEN 'Gold Supplier'
              WHEN s.gross > 200000 THEN 'Silver Supplier' WHEN s.gross > 100000 THEN 'Bronze Supplier'
              ELSE 'Standard Supplier' END AS supplier_tier,
         CASE WHEN s.total_orders > 50 THEN 'Frequent Supplier' WHEN s.total_orders > 20 THEN 'Regular Supplier'
              WHEN s.total_orders > 10 THEN 'Occasional Supplier' ELSE 'Infrequent Supplier' END AS frequency_tier,
         CASE WHEN s.unique_customers_served > 20 THEN 'Wide Customer Base' WHEN s.unique_customers_served > 10 THEN 'Moderate Customer Base'
              WHEN s.unique_customers_served > 5 THEN 'Limited Customer Base' ELSE 'Narrow Customer Base' END AS customer_reach_tier
  FROM sales s LEFT JOIN inv i ON s.supplier_key = i.supplier_key
)
SELECT CAST(row_number() OVER (ORDER BY t.total_net_revenue DESC NULLS LAST, t.supplier_key ASC NULLS LAST) AS INTEGER) AS rank,
       t.supplier_key, s.s_name AS supplier_name, t.total_orders, t.total_net_revenue,
       t.unique_customers_served, t.supplier_return_rate, n.n_name AS supplier_nation
FROM (SELECT * FROM ssi WHERE total_orders > 10
      ORDER BY total_net_revenue DESC NULLS LAST, supplier_key ASC NULLS LAST LIMIT 10) t
LEFT JOIN suppliers s ON t.supplier_key = s.s_suppkey
LEFT JOIN nations n ON s.s_nationkey = n.n_nationkey
