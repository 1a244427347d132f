WITH agg AS (
  SELECT l_orderkey AS order_key, count(l_linenumber) AS n, sum(l_quantity) AS qty,
         min(l_shipdate) AS s1, min(l_receiptdate) AS r1,
         count(*) FILTER (WHERE l_returnflag = 'R') AS returned
  FROM order_lines GROUP BY l_orderkey
), o AS (
  SELECT CASE WHEN a.qty > 300 THEN 'Large Volume Order' WHEN a.qty > 100 THEN 'Medium Volume Order'
              ELSE 'Small Volume Order' END AS volume_category,
         datediff('day', h.o_orderdate, a.s1) AS ship_days,
         datediff('day', a.s1, a.r1) AS transit_days,
         CASE WHEN a.n > 0 THEN CAST(a.returned AS DOUBLE) / a.n END AS return_rate
  FROM order_headers h LEFT JOIN agg a ON h.o_orderkey = a.order_key
), g AS (
  SELECT volume_category, avg(ship_days) AS avg_fulfillment_days, avg(transit_days) AS avg_shipping_days,
         count(*) AS order_count, avg(return_rate) AS avg_return_rate
  FROM o GROUP BY volume_category
)
SELECT CAST(row_number() OVER (ORDER BY avg_fulfillment_days ASC NULLS LAST, volume_category) AS INTEGER) AS sort_order,
       volume_category, avg_fulfillment_days, avg_shipping_days, CAST(order_count AS BIGINT) AS order_count,
       avg_return_rate
FROM g
