WITH years AS (
  SELECT l_suppkey AS supplier_key, CAST(year(l_shipdate) AS INTEGER) AS ship_year, count(*) AS shipped_lines,
         CAST(count(*) FILTER (l_shipdate - l_commitdate <= 3) AS DOUBLE) / nullif(count(l_shipdate - l_commitdate), 0) AS on_time_rate,
         avg(l_receiptdate - l_shipdate) AS avg_delivery_days,
         CAST(count(*) FILTER (l_returnflag = 'R') AS DOUBLE) / count(*) AS return_rate
  FROM order_lines GROUP BY 1, 2
)
SELECT a.*, a.on_time_rate - b.on_time_rate AS on_time_rate_change,
       CASE WHEN a.on_time_rate IS NOT NULL
            THEN rank() OVER (PARTITION BY a.ship_year ORDER BY a.on_time_rate DESC NULLS LAST) END AS reliability_rank
FROM years a
LEFT JOIN years b ON b.supplier_key = a.supplier_key AND b.ship_year = a.ship_year - 1
