WITH agg AS (
  SELECT l_orderkey AS order_key,
         count(l_linenumber) AS line_item_count,
         sum(l_quantity) AS qty,
         sum(l_extendedprice) AS gross,
         sum(l_extendedprice * l_discount) AS disc,
         sum(l_extendedprice * (1 - l_discount)) AS net,
         sum(l_extendedprice * (1 - l_discount) * l_tax) AS tax,
         CAST(sum(l_quantity) AS DOUBLE) / count(l_quantity) AS avg_line_quantity,
         CAST(sum(l_extendedprice) AS DOUBLE) / count(l_extendedprice) AS avg_line_revenue,
         min(l_shipdate) AS earliest_ship_date,
         count(DISTINCT l_partkey) AS unique_products,
         count(DISTINCT l_suppkey) AS unique_suppliers,
         count(*) FILTER (WHERE l_returnflag = 'R') AS returned_lines,
         count(*) FILTER (WHERE l_linestatus = 'F') AS filled_lines
  FROM order_lines GROUP BY l_orderkey
), o AS (
  SELECT h.o_orderkey AS order_key, h.o_custkey AS customer_key, h.o_orderdate AS order_date,
         coalesce(a.line_item_count, 0) AS line_item_count, a.qty, a.gross, a.disc, a.net, a.tax,
         a.avg_line_quantity, a.avg_line_revenue, a.earliest_ship_date,
         coalesce(a.unique_products, 0) AS unique_products,
         coalesce(a.unique_suppliers, 0) AS unique_suppliers,
         coalesce(a.returned_lines, 0) AS returned_lines,
         coalesce(a.filled_lines, 0) AS filled_lines
  FROM order_headers h LEFT JOIN agg a ON h.o_orderkey = a.order_key
), r AS (
  SELECT *,
         CASE WHEN gross > 0 THEN CAST(disc AS DOUBLE) / CAST(gross AS DOUBLE) END AS order_discount_rate,
         CASE WHEN line_item_count > 0 THEN CAST(returned_lines AS DOUBLE) / line_item_count END AS return_rate,
         CASE WHEN line_item_count > 0 THEN CAST(filled_lines AS DOUBLE) / line_item_count END AS fill_rate
  FROM o
)
SELECT order_key, customer_key, order_date, CAST(line_item_count AS BIGINT) AS line_item_count,
       CAST(qty AS DOUBLE) AS total_quantity, CAST(gross AS DOUBLE) AS total_gross_revenue,
       CAST(disc AS DOUBLE) AS total_discount_amount, CAST(net AS DOUBLE) AS total_net_revenue,
       CAST(tax AS DOUBLE) AS total_tax_amount, avg_line_quantity, avg_line_revenue,
       earliest_ship_date, CAST(unique_products AS BIGINT) AS unique_products,
       CAST(unique_suppliers AS BIGINT) AS unique_suppliers,
       CAST(returned_lines AS BIGINT) AS returned_lines, CAST(filled_lines AS BIGINT) AS filled_lines,
       order_discount_rate, return_rate, fill_rate,
       CASE WHEN qty > 300 THEN 'Large Volume Customer' WHEN qty > 100 THEN 'Medium Volume Customer'
            ELSE 'Small Volume Customer' END AS volume_category,
       CASE WHEN gross > 100000 THEN 'High Value Customer' WHEN gross > 50000 THEN 'Medium Value Customer'
            ELSE 'Low Value Customer' END AS value_category,
       CASE WHEN line_item_count > 10 THEN 'Complex Order' WHEN line_item_count > 5 THEN 'Standard Order'
            ELSE 'Simple Order' END AS order_complexity,
       coalesce(qty > 300, false) AS is_large_volume_order,
       coalesce(return_rate > 0.1, false) AS has_high_returns,
       coalesce(fill_rate < 0.8, false) AS has_low_fill_rate
FROM r
