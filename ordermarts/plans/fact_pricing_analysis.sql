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
, y AS (
  SELECT *, CASE WHEN quantity > 0 AND list_price > 0
                 THEN CAST(gross AS DOUBLE) / CAST(quantity AS DOUBLE) / CAST(list_price AS DOUBLE) END AS ratio
  FROM x
)
SELECT CAST(row_number() OVER (ORDER BY order_key, line_number, part_key, supplier_key, gross) AS BIGINT) AS pricing_fact_key,
       order_key, line_number, part_key, customer_key, part_name, manufacturer, brand, part_type,
       list_price, customer_segment, quantity, CAST(gross AS DOUBLE) AS gross_revenue,
       CAST(disc AS DOUBLE) AS discount_amount, CAST(net AS DOUBLE) AS net_revenue,
       CAST(tax AS DOUBLE) AS tax_amount,
       CASE WHEN quantity <> 0 THEN CAST(net AS DOUBLE) / CAST(quantity AS DOUBLE) END AS average_selling_point,
       CASE WHEN gross > 0 THEN CAST(disc AS DOUBLE) / CAST(gross AS DOUBLE) END AS discount_rate,
       CASE WHEN quantity > 0 THEN CAST(disc AS DOUBLE) / CAST(quantity AS DOUBLE) END AS discount_per_unit,
       CASE WHEN quantity > 0 THEN CAST(gross AS DOUBLE) / CAST(quantity AS DOUBLE) END AS unit_price,
       CASE WHEN quantity > 0 THEN CAST(net AS DOUBLE) / CAST(quantity AS DOUBLE) END AS net_unit_price,
       ratio AS price_to_list_ratio,
       CAST(gross + tax AS DOUBLE) AS gross_revenue_with_tax, CAST(net + tax AS DOUBLE) AS net_revenue_with_tax,
       CASE WHEN disc > 0.10 * gross THEN 'High Discount' WHEN disc > 0.05 * gross THEN 'Medium Discount'
            ELSE 'Low Discount' END AS discount_category,
       CASE WHEN ratio > 1.2 THEN 'Premium Pricing' WHEN ratio < 0.8 THEN 'Discount Pricing'
            ELSE 'Standard Pricing' END AS pricing_strategy
FROM y
