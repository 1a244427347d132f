SELECT 'order_lines' AS child_table, 'l_orderkey' AS child_column, 'order_headers' AS parent_table, 'o_orderkey' AS parent_column,
       CAST(l_orderkey AS BIGINT) AS orphan_value, count(*) AS child_rows
FROM order_lines WHERE l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT o_orderkey FROM order_headers WHERE o_orderkey IS NOT NULL)
GROUP BY l_orderkey
UNION ALL
SELECT 'order_lines' AS child_table, 'l_partkey' AS child_column, 'parts' AS parent_table, 'p_partkey' AS parent_column,
       CAST(l_partkey AS BIGINT) AS orphan_value, count(*) AS child_rows
FROM order_lines WHERE l_partkey IS NOT NULL AND l_partkey NOT IN (SELECT p_partkey FROM parts WHERE p_partkey IS NOT NULL)
GROUP BY l_partkey
UNION ALL
SELECT 'order_lines' AS child_table, 'l_suppkey' AS child_column, 'suppliers' AS parent_table, 's_suppkey' AS parent_column,
       CAST(l_suppkey AS BIGINT) AS orphan_value, count(*) AS child_rows
FROM order_lines WHERE l_suppkey IS NOT NULL AND l_suppkey NOT IN (SELECT s_suppkey FROM suppliers WHERE s_suppkey IS NOT NULL)
GROUP BY l_suppkey
UNION ALL
SELECT 'order_headers' AS child_table, 'o_custkey' AS child_column, 'customers' AS parent_table, 'c_custkey' AS parent_column,
       CAST(o_custkey AS BIGINT) AS orphan_value, count(*) AS child_rows
FROM order_headers WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM customers WHERE c_custkey IS NOT NULL)
GROUP BY o_custkey
UNION ALL
SELECT 'partsupp' AS child_table, 'ps_partkey' AS child_column, 'parts' AS parent_table, 'p_partkey' AS parent_column,
       CAST(ps_partkey AS BIGINT) AS orphan_value, count(*) AS child_rows
FROM partsupp WHERE ps_partkey IS NOT NULL AND ps_partkey NOT IN (SELECT p_partkey FROM parts WHERE p_partkey IS NOT NULL)
GROUP BY ps_partkey
UNION ALL
SELECT 'partsupp' AS child_table, 'ps_suppkey' AS child_column, 'suppliers' AS parent_table, 's_suppkey' AS parent_column,
       CAST(ps_suppkey AS BIGINT) AS orphan_value, count(*) AS child_rows
FROM partsupp WHERE ps_suppkey IS NOT NULL AND ps_suppkey NOT IN (SELECT s_suppkey FROM suppliers WHERE s_suppkey IS NOT NULL)
GROUP BY ps_suppkey
UNION ALL
SELECT 'customers' AS child_table, 'c_nationkey' AS child_column, 'nations' AS parent_table, 'n_nationkey' AS parent_column,
       CAST(c_nationkey AS BIGINT) AS orphan_value, count(*) AS child_rows
FROM customers WHERE c_nationkey IS NOT NULL AND c_nationkey NOT IN (SELECT n_nationkey FROM nations WHERE n_nationkey IS NOT NULL)
GROUP BY c_nationkey
UNION ALL
SELECT 'suppliers' AS child_table, 's_nationkey' AS child_column, 'nations' AS parent_table, 'n_nationkey' AS parent_column,
       CAST(s_nationkey AS BIGINT) AS orphan_value, count(*) AS child_rows
FROM suppliers WHERE s_nationkey IS NOT NULL AND s_nationkey NOT IN (SELECT n_nationkey FROM nations WHERE n_nationkey IS NOT NULL)
GROUP BY s_nationkey
UNION ALL
SELECT 'nations' AS child_table, 'n_regionkey' AS child_column, 'regions' AS parent_table, 'r_regionkey' AS parent_column,
       CAST(n_regionkey AS BIGINT) AS orphan_value, count(*) AS child_rows
FROM nations WHERE n_regionkey IS NOT NULL AND n_regionkey NOT IN (SELECT r_regionkey FROM regions WHERE r_regionkey IS NOT NULL)
GROUP BY n_regionkey
