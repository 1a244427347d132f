WITH offers AS (
  SELECT DISTINCT ps.ps_partkey, ps.ps_suppkey
  FROM partsupp ps JOIN parts p ON ps.ps_partkey = p.p_partkey
  JOIN suppliers s ON ps.ps_suppkey = s.s_suppkey
)
SELECT l.l_orderkey AS order_key, l.l_linenumber AS line_number, l.l_partkey AS part_key,
       l.l_suppkey AS supplier_key, l.l_extendedprice AS extended_price, l.loaded_at,
       CASE WHEN NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.o_orderkey = l.l_orderkey) THEN 'missing_order'
            ELSE 'missing_offer' END AS reason
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.o_orderkey = l.l_orderkey)
   OR NOT EXISTS (SELECT 1 FROM offers o WHERE o.ps_partkey = l.l_partkey AND o.ps_suppkey = l.l_suppkey)
