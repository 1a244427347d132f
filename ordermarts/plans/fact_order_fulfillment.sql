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
         l.l_shipdate AS ship_date, l.l_commitdate AS commit_date, l.l_receiptdate AS receipt_date,
         cg.n_nationkey AS customer_nation_key, sg.n_nationkey AS supplier_nation_key,
         c.c_name AS customer_name, c.c_address AS customer_address, c.c_phone AS customer_phone,
         c.c_acctbal AS account_balance, lower(c.c_mktsegment) AS customer_segment,
         cg.n_name AS customer_nation, cg.r_name AS customer_region,
         s.s_name AS supplier_name, s.s_address AS supplier_address, s.s_phone AS supplier_phone,
         s.s_acctbal AS supplier_account_balance, sg.n_name AS supplier_nation, sg.r_name AS supplier_region,
         p.p_name AS part_name, p.p_mfgr AS manufacturer, p.p_brand AS brand, p.p_type AS part_type,
         p.p_size AS part_size, p.p_container AS container, p.p_retailprice AS list_price,
         h.o_orderstatus AS order_status, h.o_orderpriority AS order_priority, h.o_clerk AS clerk,
         h.o_shippriority AS ship_priority, l.l_shipinstruct AS ship_instruct, l.l_shipmode AS ship_mode,
         l.l_quantity AS quantity, l.l_extendedprice AS gross, l.l_extendedprice * l.l_discount AS disc,
         l.l_extendedprice * (1 - l.l_discount) AS net,
         l.l_extendedprice * (1 - l.l_discount) * l.l_tax AS tax,
         l.l_returnflag AS return_flag, l.l_linestatus AS line_status, l.l_discount, l.l_tax, l.l_comment,
         CAST(datediff('day', h.o_orderdate, l.l_shipdate) AS INTEGER) AS o2s, CAST(datediff('day', h.o_orderdate, l.l_commitdate) AS INTEGER) AS o2c,
         CAST(datediff('day', h.o_orderdate, l.l_receiptdate) AS INTEGER) AS o2r, CAST(datediff('day', l.l_commitdate, l.l_shipdate) AS INTEGER) AS c2s,
         CAST(datediff('day', l.l_shipdate, l.l_receiptdate) AS INTEGER) AS s2r
  FROM order_lines l
  LEFT JOIN order_headers h ON l.l_orderkey = h.o_orderkey
  LEFT JOIN customers c ON h.o_custkey = c.c_custkey
  LEFT JOIN geo cg ON c.c_nationkey = cg.n_nationkey
  LEFT JOIN suppliers s ON l.l_suppkey = s.s_suppkey
  LEFT JOIN geo sg ON s.s_nationkey = sg.n_nationkey
  LEFT JOIN parts p ON l.l_partkey = p.p_partkey
)
SELECT CAST(row_number() OVER (
         ORDER BY x.order_key, x.line_number, x.part_key, x.supplier_key, x.gross,
                  x.quantity NULLS FIRST, x.l_discount NULLS FIRST, x.l_tax NULLS FIRST,
                  x.return_flag NULLS FIRST, x.line_status NULLS FIRST, x.ship_date NULLS FIRST,
                  x.commit_date NULLS FIRST, x.receipt_date NULLS FIRST, x.ship_instruct NULLS FIRST,
                  x.ship_mode NULLS FIRST, x.l_comment NULLS FIRST) AS BIGINT) AS order_fulfillment_fact_key,
       x.order_key, x.line_number, x.part_key, x.supplier_key, x.customer_key,
       oc.d AS order_date_key, sc.d AS ship_date_key, cc.d AS commit_date_key, rc.d AS receipt_date_key,
       x.customer_nation_key, x.supplier_nation_key, x.customer_name, x.customer_address, x.customer_phone,
       x.account_balance, x.customer_segment, x.customer_nation, x.customer_region, x.supplier_name,
       x.supplier_address, x.supplier_phone, x.supplier_account_balance, x.supplier_nation, x.supplier_region,
       x.part_name, x.manufacturer, x.brand, x.part_type, x.part_size, x.container, x.list_price,
       x.order_status, x.order_priority, x.clerk, x.ship_priority, x.ship_instruct, x.ship_mode,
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
       cc.yr AS commit_year,
       cc.qtr AS commit_quarter,
       cc.mon AS commit_month,
       cc.mon_name AS commit_month_name,
       cc.qtr_name AS commit_quarter_name,
       cc.day_type AS commit_day_type,
       cc.season AS commit_season,
       rc.yr AS receipt_year,
       rc.qtr AS receipt_quarter,
       rc.mon AS receipt_month,
       rc.mon_name AS receipt_month_name,
       rc.qtr_name AS receipt_quarter_name,
       rc.day_type AS receipt_day_type,
       rc.season AS receipt_season,
       x.quantity, CAST(x.gross AS DOUBLE) AS gross_revenue, CAST(x.disc AS DOUBLE) AS discount_amount,
       CAST(x.net AS DOUBLE) AS net_revenue, CAST(x.tax AS DOUBLE) AS tax_amount,
       x.o2s AS order_to_ship_days, x.o2c AS order_to_commit_days, x.o2r AS order_to_receipt_days,
       x.c2s AS commit_to_ship_days, x.s2r AS ship_to_receipt_days,
       CASE WHEN x.o2s <= 7 THEN 'Fast Fulfillment' WHEN x.o2s <= 14 THEN 'Standard Fulfillment'
            WHEN x.o2s <= 30 THEN 'Slow Fulfillment' ELSE 'Delayed Fulfillment' END AS fulfillment_speed_category,
       CASE WHEN x.c2s <= 3 THEN 'On Time' WHEN x.c2s <= 7 THEN 'Slightly Delayed'
            WHEN x.c2s <= 14 THEN 'Delayed' ELSE 'Significantly Delayed' END AS commitment_accuracy_category,
       CASE WHEN x.s2r <= 3 THEN 'Fast Delivery' WHEN x.s2r <= 7 THEN 'Standard Delivery'
            WHEN x.s2r <= 14 THEN 'Slow Delivery' ELSE 'Very Slow Delivery' END AS delivery_speed_category,
       coalesce(x.return_flag = 'R', false) AS is_returned, coalesce(x.line_status = 'F', false) AS is_filled,
       coalesce(x.o2s <= 7, false) AS is_fast_fulfillment, coalesce(x.c2s <= 3, false) AS is_on_time_commitment,
       coalesce(x.s2r <= 3, false) AS is_fast_delivery, coalesce(x.o2s > 30, false) AS is_delayed_fulfillment,
       coalesce(x.c2s > 14, false) AS is_late_commitment, coalesce(x.s2r > 14, false) AS is_slow_delivery,
       coalesce(x.customer_nation <> x.supplier_nation, false) AS is_international_order,
       coalesce(x.customer_region <> x.supplier_region, false) AS is_interregional_order,
       CASE WHEN x.customer_nation = x.supplier_nation THEN 'Domestic'
            WHEN x.customer_region = x.supplier_region THEN 'Intra-Regional'
            ELSE 'Inter-Regional' END AS order_geography_type,
       CASE WHEN x.quantity > 100 THEN 'Large Order' WHEN x.quantity > 50 THEN 'Medium Order' ELSE 'Small Order' END AS order_size_category,
       CASE WHEN x.order_priority IN ('1-URGENT', '2-HIGH') THEN 'High Priority'
            WHEN x.order_priority = '3-MEDIUM' THEN 'Medium Priority' ELSE 'Low Priority' END AS priority_category,
       CASE WHEN x.ship_mode = 'AIR' THEN 'Air Freight' WHEN x.ship_mode = 'TRUCK' THEN 'Ground Transport'
            WHEN x.ship_mode = 'MAIL' THEN 'Mail Service' WHEN x.ship_mode = 'SHIP' THEN 'Sea Freight'
            ELSE 'Other' END AS shipping_method_category
FROM x
LEFT JOIN cal oc ON x.order_date = oc.d
LEFT JOIN cal sc ON x.ship_date = sc.d
LEFT JOIN cal cc ON x.commit_date = cc.d
LEFT JOIN cal rc ON x.receipt_date = rc.d
