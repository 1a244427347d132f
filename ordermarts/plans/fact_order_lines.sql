WITH cal AS (
  SELECT d, CAST(year(d) AS INTEGER) AS yr, CAST(quarter(d) AS INTEGER) AS qtr,
         CAST(month(d) AS INTEGER) AS mon, monthname(d) AS mon_name, 'Q' || quarter(d) AS qtr_name,
         CASE WHEN dayofweek(d) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
         CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
              WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
  FROM (SELECT CAST(DATE '1990-01-01' + CAST(i AS INTEGER) AS DATE) AS d FROM range(10000) t(i))
), geo AS (
  SELECT n.n_nationkey, n.n_name, r.r_name
  FROM nations n LEFT JOIN regions r ON n.n_regionkey = r.r_regionkey
), x AS (
  SELECT l.l_orderkey AS order_key, l.l_linenumber AS line_number, l.l_partkey AS part_key,
         l.l_suppkey AS supplier_key, h.o_custkey AS customer_key, h.o_orderdate AS order_date,
         l.l_shipdate AS ship_date, l.l_quantity AS quantity,
         l.l_extendedprice AS gross, l.l_extendedprice * l.l_discount AS disc,
         l.l_extendedprice * (1 - l.l_discount) AS net,
         l.l_extendedprice * (1 - l.l_discount) * l.l_tax AS tax,
         ps.ps_supplycost * l.l_quantity AS cost,
         l.l_extendedprice * (1 - l.l_discount) - ps.ps_supplycost * l.l_quantity AS margin,
         p.p_name AS part_name, p.p_mfgr AS manufacturer, p.p_brand AS brand, p.p_type AS part_type,
         p.p_retailprice AS list_price,
         cg.n_nationkey AS customer_nation_key, cg.n_name AS customer_nation_name,
         cg.r_name AS customer_region_name, lower(c.c_mktsegment) AS customer_segment,
         sg.n_nationkey AS supplier_nation_key, sg.n_name AS supplier_nation_name,
         sg.r_name AS supplier_region_name
  FROM order_lines l
  JOIN order_headers h ON l.l_orderkey = h.o_orderkey
  JOIN partsupp ps ON l.l_partkey = ps.ps_partkey AND l.l_suppkey = ps.ps_suppkey
  JOIN parts p ON ps.ps_partkey = p.p_partkey
  JOIN suppliers s ON ps.ps_suppkey = s.s_suppkey
  LEFT JOIN customers c ON h.o_custkey = c.c_custkey
  LEFT JOIN geo cg ON c.c_nationkey = cg.n_nationkey
  LEFT JOIN geo sg ON s.s_nationkey = sg.n_nationkey
)
SELECT CAST(row_number() OVER (ORDER BY x.order_key, x.line_number, x.part_key, x.supplier_key, x.gross, x.cost NULLS FIRST) AS BIGINT) AS order_fact_key,
       x.order_key, x.line_number, x.part_key, x.supplier_key, x.customer_key,
       oc.d AS order_date_key, sc.d AS ship_date_key, x.customer_nation_key, x.supplier_nation_key,
       x.customer_nation_name, x.customer_region_name, x.supplier_nation_name, x.supplier_region_name,
       x.customer_segment, x.part_name, x.manufacturer, x.brand, x.part_type,
       oc.yr AS order_year, oc.qtr AS order_quarter, oc.mon AS order_month, oc.mon_name AS order_month_name,
       oc.qtr_name AS order_quarter_name, sc.yr AS ship_year, sc.qtr AS ship_quarter, sc.mon AS ship_month,
       sc.mon_name AS ship_month_name, sc.qtr_name AS ship_quarter_name, x.quantity,
       CAST(x.gross AS DOUBLE) AS gross_revenue, CAST(x.net AS DOUBLE) AS net_revenue,
       CAST(x.cost AS DOUBLE) AS supplier_cost, CAST(x.margin AS DOUBLE) AS margin,
       CASE WHEN x.quantity > 0 THEN CAST(x.gross AS DOUBLE) / CAST(x.quantity AS DOUBLE) END AS unit_price,
       CASE WHEN x.quantity > 0 THEN CAST(x.net AS DOUBLE) / CAST(x.quantity AS DOUBLE) END AS net_unit_price,
       CASE WHEN x.quantity > 0 THEN CAST(x.cost AS DOUBLE) / CAST(x.quantity AS DOUBLE) END AS unit_cost,
       CASE WHEN x.quantity > 0 THEN CAST(x.margin AS DOUBLE) / CAST(x.quantity AS DOUBLE) END AS margin_per_unit,
       CASE WHEN x.quantity > 100 THEN 'Large Order' WHEN x.quantity > 50 THEN 'Medium Order' ELSE 'Small Order' END AS order_size_category
FROM x
LEFT JOIN cal oc ON x.order_date = oc.d
LEFT JOIN cal sc ON x.ship_date = sc.d
