SELECT CAST(row_number() OVER (ORDER BY l_orderkey, l_linenumber, l_partkey, l_suppkey, l_extendedprice) AS BIGINT) AS line_key,
       l_orderkey AS order_key, l_linenumber AS line_number, l_partkey AS part_key,
       l_suppkey AS supplier_key, l_extendedprice AS extended_price
FROM order_lines
