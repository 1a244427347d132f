WITH o AS (
  SELECT h.o_orderkey,
         (SELECT sum(l.l_extendedprice * (1 - l.l_discount)) FROM order_lines l
          WHERE l.l_orderkey = h.o_orderkey) AS net
  FROM order_headers h
)
SELECT 'order_line_rollup' AS table_name, 'total_net_revenue' AS column_name,
       CAST(0 AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value,
       CAST(count(*) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE net IS NOT NULL AND net < 0) AS BIGINT) AS failures,
       CASE WHEN count(*) FILTER (WHERE net IS NOT NULL AND net < 0) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM o
