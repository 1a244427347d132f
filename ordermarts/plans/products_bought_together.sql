WITH held AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM order_lines),
counts AS (SELECT p, count(*) AS n FROM held GROUP BY 1),
pairs AS (
  SELECT a.p AS pa, b.p AS pb, count(*) AS n FROM held a JOIN held b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT pa AS part_key_a, pb AS part_key_b, x.p_name AS part_name_a, y.p_name AS part_name_b, pairs.n AS orders_together,
       ca.n AS orders_a, cb.n AS orders_b,
       CAST(pairs.n AS DOUBLE) * (SELECT count(DISTINCT o) FROM held) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM pairs JOIN counts ca ON ca.p = pa JOIN counts cb ON cb.p = pb
LEFT JOIN parts x ON x.p_partkey = pa LEFT JOIN parts y ON y.p_partkey = pb
