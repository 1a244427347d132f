WITH x AS (
  SELECT l.l_orderkey AS order_key, l.l_linenumber AS line_number, l.l_suppkey AS supplier_key,
         l.l_partkey AS part_key, l.l_quantity AS quantity, ps.ps_availqty AS available_quantity,
         ps.ps_supplycost AS supply_cost, l.l_extendedprice AS gross,
         l.l_extendedprice * l.l_discount AS disc, l.l_extendedprice * (1 - l.l_discount) AS net,
         l.l_extendedprice * (1 - l.l_discount) * l.l_tax AS tax,
         ps.ps_supplycost * l.l_quantity AS cost,
         l.l_extendedprice * (1 - l.l_discount) - ps.ps_supplycost * l.l_quantity AS margin,
         l.l_returnflag, l.l_linestatus
  FROM order_lines l
  LEFT JOIN partsupp ps ON l.l_partkey = ps.ps_partkey AND l.l_suppkey = ps.ps_suppkey
), y AS (
  SELECT *, CASE WHEN net <> 0 THEN CAST(margin AS DOUBLE) / CAST(net AS DOUBLE) END AS margin_pct FROM x
)
SELECT order_key, line_number, supplier_key, part_key, quantity, available_quantity, supply_cost,
       CAST(gross AS DOUBLE) AS gross_revenue, CAST(disc AS DOUBLE) AS discount_amount,
       CAST(net AS DOUBLE) AS net_revenue, CAST(tax AS DOUBLE) AS tax_amount,
       CAST(cost AS DOUBLE) AS total_supplier_cost, CAST(margin AS DOUBLE) AS margin, margin_pct,
       CASE WHEN supply_cost > 0 THEN CAST(gross AS DOUBLE) / CAST(supply_cost AS DOUBLE) END AS markup_ratio,
       CASE WHEN available_quantity > 0 THEN CAST(quantity AS DOUBLE) / CAST(available_quantity AS DOUBLE) END AS utilization_rate,
       coalesce(l_returnflag = 'R', false) AS is_returned,
       coalesce(l_linestatus = 'F', false) AS is_filled,
       CASE WHEN margin_pct > 0.3 THEN 'High Margin' WHEN margin_pct > 0.15 THEN 'Medium Margin' ELSE 'Low Margin' END AS margin_category,
       CASE WHEN supply_cost < 0.5 * gross THEN 'High Markup' WHEN supply_cost < 0.7 * gross THEN 'Medium Markup' ELSE 'Low Markup' END AS markup_category,
       CASE WHEN available_quantity > 2 * quantity THEN 'High Availability' WHEN available_quantity > quantity THEN 'Medium Availability'
            ELSE 'Low Availability' END AS availability_category,
       CASE WHEN quantity > 100 THEN 'Large Order' WHEN quantity > 50 THEN 'Medium Order' ELSE 'Small Order' END AS order_size_category
FROM y
