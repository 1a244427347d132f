WITH lines AS (
  SELECT l.*, l.l_extendedprice * (1 - l.l_discount) AS net,
         EXISTS (SELECT 1 FROM order_headers h WHERE h.o_orderkey = l.l_orderkey) AS has_order
  FROM order_lines l
), offers AS (
  SELECT ps.ps_partkey, ps.ps_suppkey
  FROM partsupp ps JOIN parts p ON ps.ps_partkey = p.p_partkey JOIN suppliers s ON ps.ps_suppkey = s.s_suppkey
), priced AS (
  SELECT l.net FROM lines l JOIN offers o ON l.l_partkey = o.ps_partkey AND l.l_suppkey = o.ps_suppkey
  WHERE l.has_order
), supplied AS (
  SELECT l.net FROM lines l LEFT JOIN partsupp ps ON l.l_partkey = ps.ps_partkey AND l.l_suppkey = ps.ps_suppkey
), per_order AS (
  SELECT h.o_orderkey, h.o_custkey, (SELECT sum(l.net) FROM lines l WHERE l.l_orderkey = h.o_orderkey) AS net
  FROM order_headers h
), per_customer AS (
  SELECT o_custkey, sum(net) AS net FROM per_order GROUP BY o_custkey
), per_supplier AS (
  SELECT l_suppkey, sum(net) AS net FROM lines GROUP BY l_suppkey
), t AS (
  SELECT 'fact_line_pricing_analysis' AS table_name, count(*) AS row_count, sum(net) AS total FROM priced
  UNION ALL SELECT 'fact_order_lines', count(*), sum(net) FROM priced
  UNION ALL SELECT 'fact_pricing_analysis', count(*), sum(net) FROM priced
  UNION ALL SELECT 'fact_shipping_analysis', count(*), sum(net) FROM priced
  UNION ALL SELECT 'fact_supplier_performance', count(*), sum(net) FROM supplied
  UNION ALL SELECT 'fact_order_fulfillment', count(*), sum(net) FROM lines
  UNION ALL SELECT 'fact_customer_orders', count(*), sum(net) FROM per_order
  UNION ALL SELECT 'fact_customer_summary', count(*), sum(net) FROM per_customer
  UNION ALL SELECT 'fact_supplier_summary', count(*), sum(net) FROM per_supplier
  UNION ALL SELECT 'fact_order_summary', count(*), sum(net) FROM per_order
  UNION ALL SELECT 'customer_lifetime_value', count(*), sum(net) FROM per_customer
)
SELECT t.table_name, CAST(t.row_count AS BIGINT) AS row_count, CAST(t.total AS DOUBLE) AS total_net_revenue,
       CAST(t.total - b.base AS DOUBLE) AS difference
FROM t CROSS JOIN (SELECT sum(net) AS base FROM lines WHERE has_order) b
