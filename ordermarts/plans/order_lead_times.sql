WITH agg AS (
  SELECT l_orderkey AS order_key, count(DISTINCT l_shipmode) AS modes,
         count(DISTINCT l_shipinstruct) AS instructions,
         min(l_shipdate) AS s1, max(l_shipdate) AS s2, min(l_commitdate) AS c1, max(l_commitdate) AS c2,
         min(l_receiptdate) AS r1, max(l_receiptdate) AS r2,
         count(*) FILTER (WHERE l_returnflag = 'R') AS returned
  FROM order_lines GROUP BY l_orderkey
), g AS (
  SELECT h.o_orderkey AS order_key, coalesce(a.modes, 0) AS modes,
         coalesce(a.instructions, 0) AS instructions, coalesce(a.returned, 0) AS returned,
         CAST(datediff('day', h.o_orderdate, a.s1) AS INTEGER) AS order_to_first_ship_days,
         CAST(datediff('day', h.o_orderdate, a.s2) AS INTEGER) AS order_to_last_ship_days,
         CAST(datediff('day', h.o_orderdate, a.c1) AS INTEGER) AS order_to_first_commit_days,
         CAST(datediff('day', h.o_orderdate, a.c2) AS INTEGER) AS order_to_last_commit_days,
         CAST(datediff('day', h.o_orderdate, a.r1) AS INTEGER) AS order_to_first_receipt_days,
         CAST(datediff('day', h.o_orderdate, a.r2) AS INTEGER) AS order_to_last_receipt_days,
         CAST(datediff('day', a.c1, a.s1) AS INTEGER) AS first_commit_to_ship_days,
         CAST(datediff('day', a.s1, a.r1) AS INTEGER) AS first_ship_to_receipt_days,
         CAST(datediff('day', a.s2, a.r2) AS INTEGER) AS last_ship_to_receipt_days
  FROM order_headers h LEFT JOIN agg a ON h.o_orderkey = a.order_key
)
SELECT order_key, CAST(modes AS BIGINT) AS shipping_methods_used,
       CAST(instructions AS BIGINT) AS shipping_instructions_used,
       order_to_first_ship_days, order_to_last_ship_days, order_to_first_commit_days,
       order_to_last_commit_days, order_to_first_receipt_days, order_to_last_receipt_days,
       first_commit_to_ship_days, first_ship_to_receipt_days, last_ship_to_receipt_days,
       CASE WHEN order_to_first_ship_days <= 7 THEN 'Fast Fulfillment' WHEN order_to_first_ship_days <= 14 THEN 'Standard Fulfillment'
            WHEN order_to_first_ship_days <= 30 THEN 'Slow Fulfillment' ELSE 'Delayed Fulfillment' END AS fulfillment_speed_category,
       CASE WHEN first_commit_to_ship_days <= 3 THEN 'On Time' WHEN first_commit_to_ship_days <= 7 THEN 'Slightly Delayed'
            WHEN first_commit_to_ship_days <= 14 THEN 'Delayed' ELSE 'Significantly Delayed' END AS commitment_accuracy_category,
       CASE WHEN first_ship_to_receipt_days <= 3 THEN 'Fast Delivery' WHEN first_ship_to_receipt_days <= 7 THEN 'Standard Delivery'
            WHEN first_ship_to_receipt_days <= 14 THEN 'Slow Delivery' ELSE 'Very Slow Delivery' END AS delivery_speed_category,
       coalesce(order_to_first_ship_days <= 7, false) AS is_fast_fulfillment,
       coalesce(order_to_first_ship_days > 30, false) AS is_delayed_fulfillment,
       coalesce(first_commit_to_ship_days <= 3, false) AS is_on_time_commitment,
       coalesce(first_commit_to_ship_days > 14, false) AS is_late_commitment,
       coalesce(first_ship_to_receipt_days <= 3, false) AS is_fast_delivery,
       coalesce(first_ship_to_receipt_days > 14, false) AS is_slow_delivery,
       returned > 0 AS has_returns
FROM g
