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
, x AS (
  SELECT o.*, CAST(datediff('day', o.order_date, o.s1) AS INTEGER) AS o2s1, CAST(datediff('day', o.order_date, o.s2) AS INTEGER) AS o2s2,
         CAST(datediff('day', o.order_date, o.c1) AS INTEGER) AS o2c1, CAST(datediff('day', o.order_date, o.c2) AS INTEGER) AS o2c2,
         CAST(datediff('day', o.order_date, o.r1) AS INTEGER) AS o2r1, CAST(datediff('day', o.order_date, o.r2) AS INTEGER) AS o2r2,
         CAST(datediff('day', o.c1, o.s1) AS INTEGER) AS c2s, CAST(datediff('day', o.s1, o.r1) AS INTEGER) AS s2r1, CAST(datediff('day', o.s2, o.r2) AS INTEGER) AS s2r2
  FROM o
)
SELECT CAST(row_number() OVER (ORDER BY x.order_key) AS BIGINT) AS order_summary_fact_key,
       x.order_key, x.customer_key, oc.d AS order_date_key,
       g.n_nationkey AS nation_key, g.r_regionkey AS region_key, g.c_name AS customer_name,
       g.c_address AS customer_address, g.c_phone AS customer_phone, g.c_acctbal AS account_balance,
       g.segment AS customer_segment, g.n_name AS customer_nation, g.r_name AS customer_region,
       x.order_status, x.order_priority, x.clerk, x.ship_priority,
       oc.yr AS order_year, oc.qtr AS order_quarter, oc.mon AS order_month, oc.mon_name AS order_month_name,
       oc.qtr_name AS order_quarter_name, oc.day_type AS order_day_type, oc.season AS order_season,
       CAST(x.n AS BIGINT) AS line_item_count, CAST(x.qty AS DOUBLE) AS total_quantity,
       CAST(x.gross AS DOUBLE) AS total_gross_revenue, CAST(x.disc AS DOUBLE) AS total_discount_amount,
       CAST(x.net AS DOUBLE) AS total_net_revenue, CAST(x.tax AS DOUBLE) AS total_tax_amount,
       CAST(x.parts AS BIGINT) AS unique_products, CAST(x.supps AS BIGINT) AS unique_suppliers,
       CAST(x.returned AS BIGINT) AS returned_lines, CAST(x.filled AS BIGINT) AS filled_lines,
       x.avg_line_quantity, x.avg_line_revenue, CAST(x.modes AS BIGINT) AS shipping_methods_used,
       CAST(x.instructions AS BIGINT) AS shipping_instructions_used,
       x.o2s1 AS order_to_first_ship_days, x.o2s2 AS order_to_last_ship_days,
       x.o2c1 AS order_to_first_commit_days, x.o2c2 AS order_to_last_commit_days,
       x.o2r1 AS order_to_first_receipt_days, x.o2r2 AS order_to_last_receipt_days,
       x.c2s AS first_commit_to_ship_days, x.s2r1 AS first_ship_to_receipt_days,
       x.s2r2 AS last_ship_to_receipt_days,
       CASE WHEN x.n > 0 THEN CAST(x.qty AS DOUBLE) / x.n END AS avg_quantity_per_line,
       CASE WHEN x.n > 0 THEN CAST(x.gross AS DOUBLE) / x.n END AS avg_revenue_per_line,
       CASE WHEN x.gross > 0 THEN CAST(x.disc AS DOUBLE) / CAST(x.gross AS DOUBLE) END AS order_discount_rate,
       x.return_rate AS order_return_rate, x.fill_rate AS order_fill_rate,
       CASE WHEN x.o2s1 <= 7 THEN 'Fast Fulfillment' WHEN x.o2s1 <= 14 THEN 'Standard Fulfillment'
            WHEN x.o2s1 <= 30 THEN 'Slow Fulfillment' ELSE 'Delayed Fulfillment' END AS fulfillment_speed_category,
       CASE WHEN x.c2s <= 3 THEN 'On Time' WHEN x.c2s <= 7 THEN 'Slightly Delayed'
            WHEN x.c2s <= 14 THEN 'Delayed' ELSE 'Significantly Delayed' END AS commitment_accuracy_category,
       CASE WHEN x.s2r1 <= 3 THEN 'Fast Delivery' WHEN x.s2r1 <= 7 THEN 'Standard Delivery'
            WHEN x.s2r1 <= 14 THEN 'Slow Delivery' ELSE 'Very Slow Delivery' END AS delivery_speed_category,
       CASE WHEN x.qty > 300 THEN 'Large Volume Order' WHEN x.qty > 100 THEN 'Medium Volume Order'
            ELSE 'Small Volume Order' END AS volume_category,
       CASE WHEN x.gross > 100000 THEN 'High Value Order' WHEN x.gross > 50000 THEN 'Medium Value Order'
            ELSE 'Low Value Order' END AS value_category,
       CASE WHEN x.n > 10 THEN 'Complex Order' WHEN x.n > 5 THEN 'Standard Order' ELSE 'Simple Order' END AS complexity_category,
       CASE WHEN x.parts > 1 THEN 'Multi-Product' ELSE 'Single Product' END AS product_diversity_category,
       CASE WHEN x.supps > 1 THEN 'Multi-Supplier' ELSE 'Single Supplier' END AS supplier_diversity_category,
       CASE WHEN x.order_priority IN ('1-URGENT', '2-HIGH') THEN 'High Priority'
            WHEN x.order_priority = '3-MEDIUM' THEN 'Medium Priority' ELSE 'Low Priority' END AS priority_category,
       coalesce(x.o2s1 <= 7, false) AS is_fast_fulfillment, coalesce(x.c2s <= 3, false) AS is_on_time_commitment,
       coalesce(x.s2r1 <= 3, false) AS is_fast_delivery, coalesce(x.o2s1 > 30, false) AS is_delayed_fulfillment,
       coalesce(x.c2s > 14, false) AS is_late_commitment, coalesce(x.s2r1 > 14, false) AS is_slow_delivery,
       x.returned > 0 AS has_returns, coalesce(x.return_rate > 0.1, false) AS has_high_return_rate,
       coalesce(x.fill_rate < 0.8, false) AS has_low_fill_rate, x.supps > 1 AS is_multi_supplier_order,
       x.parts > 1 AS is_multi_product_order
FROM x
LEFT JOIN geo g ON x.customer_key = g.c_custkey
LEFT JOIN cal oc ON x.order_date = oc.d
