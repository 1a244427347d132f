SELECT l_orderkey, l_linenumber, count(*) AS occurrences
FROM order_lines GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1
