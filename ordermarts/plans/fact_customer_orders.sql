WITH cal AS (
  SELECT d, CAST(year(d) AS INTEGER) AS yr, CAST(quarter(d) AS INTEGER) AS qtr,
         CAST(month(d) AS INTEGER) AS mon, monthname(d) AS mon_name, 'Q' || quarter(d) AS qtr_name,
         CASE WHEN dayofweek(d) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
         CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
              WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
  FROM (SELECT CAST(DATE '1990-01-01' + CAST(i AS INTEGER) AS DATE) AS d FROM range(10000) t(i))
), geo AS (
  SELECT c.c_custkey, n.n_nationkey, n.n_name, r.r_regionkey, r.r_name, c.c_name, c.c_address,
         c.c_phone, c.c_acctbal, lower(c.c_mktsegment) AS segment
  FROM customers c
  LEFT JOIN nations n ON c.c_nationkey = n.n_nationkey
  LEFT JOIN regions r ON n.n_regionkey = r.r_regionkey
), agg AS (
  SELECT l_orderkey AS order_key, count(l_linenumber) AS n, sum(l_quantity) AS qty,
         sum(l_extendedprice) AS gross, sum(l_extendedprice * l_discount) AS disc,
         sum(l_extendedprice * (1 - l_discount)) AS net,
         sum(l_extendedprice * (1 - l_discount) * l_tax) AS tax,
         CAST(sum(l_quantity) AS DOUBLE) / count(l_quantity) AS avg_line_quantity,
         CAST(sum(l_extendedprice) AS DOUBLE) / count(l_extendedprice) AS avg_line_revenue,
         min(l_shipdate) AS s1, max(l_shipdate) AS s2, min(l_commitdate) AS c1, max(l_commitdate) AS c2,
         min(l_receiptdate) AS r1, max(l_receiptdate) AS r2,
         count(DISTINCT l_partkey) AS parts, count(DISTINCT l_suppkey) AS supps,
         count(DISTINCT l_shipmode) AS modes, count(DISTINCT l_shipinstruct) AS instructions,
         count(*) FILTER (WHERE l_returnflag = 'R') AS returned,
         count(*) FILTER (WHERE l_linestatus = 'F') AS filled
  FROM order_lines GROUP BY l_orderkey
), o AS (
  SELECT h.o_orderkey AS order_key, h.o_custkey AS customer_key, h.o_orderdate AS order_date,
         h.o_orderstatus AS order_status, h.o_orderpriority AS order_priority, h.o_clerk AS clerk,
         h.o_shippriority AS ship_priority, coalesce(a.n, 0) AS n, a.qty, a.gross, a.disc, a.net, a.tax,
         a.avg_line_quantity, a.avg_line_revenue, a.s1, a.s2, a.c1, a.c2, a.r1, a.r2,
         coalesce(a.parts, 0) AS parts, coalesce(a.supps, 0) AS supps, coalesce(a.modes, 0) AS modes,
         coalesce(a.instructions, 0) AS instructions, coalesce(a.returned, 0) AS returned,
         coalesce(a.filled, 0) AS filled,
         CASE WHEN a.n > 0 THEN CAST(a.returned AS DOUBLE) / a.n END AS return_rate,
         CASE WHEN a.n > 0 THEN CAST(a.filled AS DOUBLE) / a.n END AS fill_rate
  FROM order_headers h LEFT JOIN agg a ON h.o_orderkey = a.order_key
)
SELECT CAST(row_number() OVER (ORDER BY o.order_key) AS BIGINT) AS customer_order_fact_key,
       o.order_key, o.customer_key, oc.d AS order_date_key, sc.d AS ship_date_key,
       g.n_nationkey AS nation_key, g.r_regionkey AS region_key, g.c_name AS customer_name,
       g.c_address AS customer_address, g.c_phone AS customer_phone, g.c_acctbal AS account_balance,
       g.segment AS customer_segment, g.n_name AS customer_nation, g.r_name AS customer_region,
       o.order_status, o.order_priority, o.clerk, o.ship_priority,
       oc.yr AS order_year, oc.qtr AS order_quarter, oc.mon AS order_month, oc.mon_name AS order_month_name,
       oc.qtr_name AS order_quarter_name, oc.day_type AS order_day_type, oc.season AS order_season,
       sc.yr AS ship_year, sc.qtr AS ship_quarter, sc.mon AS ship_month, sc.mon_name AS ship_month_name,
       sc.qtr_name AS ship_quarter_name, sc.day_type AS ship_day_type, sc.season AS ship_season,
       CAST(o.n AS BIGINT) AS line_item_count, CAST(o.qty AS DOUBLE) AS total_quantity,
       CAST(o.gross AS DOUBLE) AS total_gross_revenue, CAST(o.disc AS DOUBLE) AS total_discount_amount,
       CAST(o.net AS DOUBLE) AS total_net_revenue, CAST(o.tax AS DOUBLE) AS total_tax_amount,
       o.avg_line_quantity, o.avg_line_revenue, CAST(o.parts AS BIGINT) AS unique_products,
       CAST(o.supps AS BIGINT) AS unique_suppliers, CAST(o.returned AS BIGINT) AS returned_lines,
       CAST(o.filled AS BIGINT) AS filled_lines,
       CASE WHEN o.gross > 0 THEN CAST(o.disc AS DOUBLE) / CAST(o.gross AS DOUBLE) END AS order_discount_rate,
       CASE WHEN o.n > 0 THEN CAST(o.qty AS DOUBLE) / o.n END AS avg_quantity_per_line,
       CASE WHEN o.n > 0 THEN CAST(o.gross AS DOUBLE) / o.n END AS avg_revenue_per_line,
       o.return_rate, o.fill_rate,
       CASE WHEN o.qty > 300 THEN 'Large Volume Customer' WHEN o.qty > 100 THEN 'Medium Volume Customer'
            ELSE 'Small Volume Customer' END AS volume_category,
       CASE WHEN o.gross > 100000 THEN 'High Value Customer' WHEN o.gross > 50000 THEN 'Medium Value Customer'
            ELSE 'Low Value Customer' END AS value_category,
       CASE WHEN o.n > 10 THEN 'Complex Order' WHEN o.n > 5 THEN 'Standard Order' ELSE 'Simple Order' END AS order_complexity,
       CASE WHEN o.parts > 1 THEN 'Multi-Product' ELSE 'Single Product' END AS product_diversity,
       CASE WHEN o.supps > 1 THEN 'Multi-Supplier' ELSE 'Single Supplier' END AS supplier_diversity,
       coalesce(o.qty > 300, false) AS is_large_volume_order,
       coalesce(o.return_rate > 0.1, false) AS has_high_returns,
       coalesce(o.fill_rate < 0.8, false) AS has_low_fill_rate
FROM o
LEFT JOIN geo g ON o.customer_key = g.c_custkey
LEFT JOIN cal oc ON o.order_date = oc.d
LEFT JOIN cal sc ON o.s1 = sc.d
