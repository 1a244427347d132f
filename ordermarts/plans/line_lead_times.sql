WITH g AS (
  SELECT l.l_orderkey AS order_key, l.l_linenumber AS line_number, l.l_partkey AS part_key,
         l.l_suppkey AS supplier_key,
         CAST(datediff('day', h.o_orderdate, l.l_shipdate) AS INTEGER) AS order_to_ship_days,
         CAST(datediff('day', h.o_orderdate, l.l_commitdate) AS INTEGER) AS order_to_commit_days,
         CAST(datediff('day', h.o_orderdate, l.l_receiptdate) AS INTEGER) AS order_to_receipt_days,
         CAST(datediff('day', l.l_commitdate, l.l_shipdate) AS INTEGER) AS commit_to_ship_days,
         CAST(datediff('day', l.l_shipdate, l.l_receiptdate) AS INTEGER) AS ship_to_receipt_days,
         h.o_orderpriority AS priority, l.l_shipmode AS mode
  FROM order_lines l LEFT JOIN order_headers h ON l.l_orderkey = h.o_orderkey
)
SELECT order_key, line_number, part_key, supplier_key, order_to_ship_days, order_to_commit_days,
       order_to_receipt_days, commit_to_ship_days, ship_to_receipt_days,
       CASE WHEN order_to_ship_days <= 7 THEN 'Fast Fulfillment' WHEN order_to_ship_days <= 14 THEN 'Standard Fulfillment'
            WHEN order_to_ship_days <= 30 THEN 'Slow Fulfillment' ELSE 'Delayed Fulfillment' END AS fulfillment_speed_category,
       CASE WHEN commit_to_ship_days <= 3 THEN 'On Time' WHEN commit_to_ship_days <= 7 THEN 'Slightly Delayed'
            WHEN commit_to_ship_days <= 14 THEN 'Delayed' ELSE 'Significantly Delayed' END AS commitment_accuracy_category,
       CASE WHEN ship_to_receipt_days <= 3 THEN 'Fast Delivery' WHEN ship_to_receipt_days <= 7 THEN 'Standard Delivery'
            WHEN ship_to_receipt_days <= 14 THEN 'Slow Delivery' ELSE 'Very Slow Delivery' END AS delivery_speed_category,
       coalesce(order_to_ship_days <= 7, false) AS is_fast_fulfillment,
       coalesce(order_to_ship_days > 30, false) AS is_delayed_fulfillment,
       coalesce(commit_to_ship_days <= 3, false) AS is_on_time_commitment,
       coalesce(commit_to_ship_days > 14, false) AS is_late_commitment,
       coalesce(ship_to_receipt_days <= 3, false) AS is_fast_delivery,
       coalesce(ship_to_receipt_days > 14, false) AS is_slow_delivery,
       CASE WHEN priority IN ('1-URGENT', '2-HIGH') THEN 'High Priority' WHEN priority = '3-MEDIUM' THEN 'Medium Priority'
            ELSE 'Low Priority' END AS priority_category,
       CASE WHEN mode = 'AIR' THEN 'Air Freight' WHEN mode = 'TRUCK' THEN 'Ground Transport'
            WHEN mode = 'MAIL' THEN 'Mail Service' WHEN mode = 'SHIP' THEN 'Sea Freight' ELSE 'Other' END AS shipping_method_category
FROM g
