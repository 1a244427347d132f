WITH cal AS (
  SELECT d, CAST(year(d) AS INTEGER) AS yr, CAST(quarter(d) AS INTEGER) AS qtr,
         CAST(month(d) AS INTEGER) AS mon, monthname(d) AS mon_name, 'Q' || quarter(d) AS qtr_name,
         CASE WHEN dayofweek(d) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
         CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
              WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
  FROM (SELECT CAST(DATE '1990-01-01' + CAST(i AS INTEGER) AS DATE) AS d FROM range(10000) t(i))
), x AS (
  SELECT l.l_suppkey AS supplier_key, l.l_orderkey AS order_key, l.l_linenumber AS line_number,
         l.l_partkey AS part_key, l.l_quantity AS quantity, l.l_extendedprice AS gross,
         l.l_discount AS discount, l.l_tax AS tax_rate, l.l_returnflag AS return_flag,
         l.l_linestatus AS line_status, l.l_shipdate AS ship_date, l.l_commitdate AS commit_date,
         l.l_receiptdate AS receipt_date, l.l_shipinstruct AS ship_instruct, l.l_shipmode AS ship_mode,
         h.o_orderdate AS order_date, h.o_orderstatus AS order_status,
         h.o_orderpriority AS order_priority, ps.ps_availqty AS available_quantity,
         ps.ps_supplycost AS supply_cost,
         l.l_extendedprice * l.l_discount AS disc, l.l_extendedprice * (1 - l.l_discount) AS net,
         l.l_extendedprice * (1 - l.l_discount) * l.l_tax AS tax,
         ps.ps_supplycost * l.l_quantity AS cost,
         l.l_extendedprice * (1 - l.l_discount) - ps.ps_supplycost * l.l_quantity AS margin
  FROM order_lines l
  LEFT JOIN order_headers h ON l.l_orderkey = h.o_orderkey
  LEFT JOIN partsupp ps ON l.l_partkey = ps.ps_partkey AND l.l_suppkey = ps.ps_suppkey
), y AS (
  SELECT x.*, CASE WHEN x.net <> 0 THEN CAST(x.margin AS DOUBLE) / CAST(x.net AS DOUBLE) END AS margin_pct,
         CAST(row_number() OVER (ORDER BY x.supplier_key NULLS FIRST, x.order_key NULLS FIRST, x.line_number NULLS FIRST, x.part_key NULLS FIRST, x.quantity NULLS FIRST, x.gross NULLS FIRST, x.discount NULLS FIRST, x.tax_rate NULLS FIRST, x.return_flag NULLS FIRST, x.line_status NULLS FIRST, x.ship_date NULLS FIRST, x.commit_date NULLS FIRST, x.receipt_date NULLS FIRST, x.ship_instruct NULLS FIRST, x.ship_mode NULLS FIRST, x.order_date NULLS FIRST, x.order_status NULLS FIRST, x.order_priority NULLS FIRST, x.available_quantity NULLS FIRST, x.supply_cost NULLS FIRST) AS BIGINT) AS k
  FROM x
), sgeo AS (
  SELECT s.s_suppkey, n.n_nationkey, n.n_name, r.r_regionkey, r.r_name, s.s_name, s.s_address,
         s.s_phone, s.s_acctbal
  FROM suppliers s
  LEFT JOIN nations n ON s.s_nationkey = n.n_nationkey
  LEFT JOIN regions r ON n.n_regionkey = r.r_regionkey
)
SELECT y.k AS supplier_performance_fact_key, y.supplier_key, y.order_key, y.line_number, y.part_key,
       oc.d AS order_date_key, sc.d AS ship_date_key, g.n_nationkey AS nation_key, g.r_regionkey AS region_key,
       g.s_name AS supplier_name, g.s_address AS supplier_address, g.s_phone AS supplier_phone,
       g.s_acctbal AS account_balance, g.n_name AS supplier_nation, g.r_name AS supplier_region,
       p.p_name AS part_name, p.p_mfgr AS manufacturer, p.p_brand AS brand, p.p_type AS part_type,
       p.p_size AS part_size, p.p_container AS container, p.p_retailprice AS list_price,
       y.order_status, y.order_priority,
       oc.yr AS order_year,
       oc.qtr AS order_quarter,
       oc.mon AS order_month,
       oc.mon_name AS order_month_name,
       oc.qtr_name AS order_quarter_name,
       oc.day_type AS order_day_type,
       oc.season AS order_season,
       sc.yr AS ship_year,
       sc.qtr AS ship_quarter,
       sc.mon AS ship_month,
       sc.mon_name AS ship_month_name,
       sc.qtr_name AS ship_quarter_name,
       sc.day_type AS ship_day_type,
       sc.season AS ship_season,
       y.quantity, CAST(y.gross AS DOUBLE) AS gross_revenue, CAST(y.disc AS DOUBLE) AS discount_amount,
       CAST(y.net AS DOUBLE) AS net_revenue, CAST(y.tax AS DOUBLE) AS tax_amount,
       y.available_quantity, y.supply_cost, CAST(y.cost AS DOUBLE) AS total_supplier_cost,
       CAST(y.margin AS DOUBLE) AS margin, y.margin_pct,
       CASE WHEN y.quantity > 0 THEN CAST(y.gross AS DOUBLE) / CAST(y.quantity AS DOUBLE) END AS unit_price,
       CASE WHEN y.quantity > 0 THEN CAST(y.net AS DOUBLE) / CAST(y.quantity AS DOUBLE) END AS net_unit_price,
       CASE WHEN y.quantity > 0 THEN CAST(y.cost AS DOUBLE) / CAST(y.quantity AS DOUBLE) END AS unit_cost,
       CASE WHEN y.quantity > 0 THEN CAST(y.margin AS DOUBLE) / CAST(y.quantity AS DOUBLE) END AS margin_per_unit,
       CASE WHEN y.supply_cost > 0 THEN CAST(y.gross AS DOUBLE) / CAST(y.supply_cost AS DOUBLE) END AS markup_ratio,
       CASE WHEN y.available_quantity > 0 THEN CAST(y.quantity AS DOUBLE) / CAST(y.available_quantity AS DOUBLE) END AS utilization_rate,
       coalesce(y.return_flag = 'R', false) AS is_returned, coalesce(y.line_status = 'F', false) AS is_filled,
       CASE WHEN y.margin_pct > 0.3 THEN 'High Margin' WHEN y.margin_pct > 0.15 THEN 'Medium Margin' ELSE 'Low Margin' END AS margin_category,
       CASE WHEN y.quantity > 100 THEN 'Large Order' WHEN y.quantity > 50 THEN 'Medium Order' ELSE 'Small Order' END AS order_size_category,
       CASE WHEN y.supply_cost < 0.5 * y.gross THEN 'High Markup' WHEN y.supply_cost < 0.7 * y.gross THEN 'Medium Markup'
            ELSE 'Low Markup' END AS markup_category,
       CASE WHEN y.available_quantity > 2 * y.quantity THEN 'High Availability'
            WHEN y.available_quantity > y.quantity THEN 'Medium Availability' ELSE 'Low Availability' END AS availability_category
FROM y
LEFT JOIN sgeo g ON y.supplier_key = g.s_suppkey
LEFT JOIN parts p ON y.part_key = p.p_partkey
LEFT JOIN cal oc ON y.order_date = oc.d
LEFT JOIN cal sc ON y.ship_date = sc.d
