WITH v AS (
SELECT 'customers' AS table_name, 'not_null' AS check_name, 'c_custkey' AS column_name, CAST((SELECT count(*) FROM customers WHERE c_custkey IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS check_name, 'c_name' AS column_name, CAST((SELECT count(*) FROM customers WHERE c_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS check_name, 'c_nationkey' AS column_name, CAST((SELECT count(*) FROM customers WHERE c_nationkey IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'customers' AS table_name, 'unique' AS check_name, 'c_custkey' AS column_name, CAST((SELECT count(*) FROM (SELECT c_custkey FROM customers WHERE c_custkey IS NOT NULL GROUP BY c_custkey HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'order_headers' AS table_name, 'not_null' AS check_name, 'o_orderkey' AS column_name, CAST((SELECT count(*) FROM order_headers WHERE o_orderkey IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'order_headers' AS table_name, 'not_null' AS check_name, 'o_custkey' AS column_name, CAST((SELECT count(*) FROM order_headers WHERE o_custkey IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'order_headers' AS table_name, 'unique' AS check_name, 'o_orderkey' AS column_name, CAST((SELECT count(*) FROM (SELECT o_orderkey FROM order_headers WHERE o_orderkey IS NOT NULL GROUP BY o_orderkey HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null' AS check_name, 'l_orderkey' AS column_name, CAST((SELECT count(*) FROM order_lines WHERE l_orderkey IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null' AS check_name, 'l_partkey' AS column_name, CAST((SELECT count(*) FROM order_lines WHERE l_partkey IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null' AS check_name, 'l_suppkey' AS column_name, CAST((SELECT count(*) FROM order_lines WHERE l_suppkey IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'suppliers' AS table_name, 'not_null' AS check_name, 's_suppkey' AS column_name, CAST((SELECT count(*) FROM suppliers WHERE s_suppkey IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'suppliers' AS table_name, 'not_null' AS check_name, 's_name' AS column_name, CAST((SELECT count(*) FROM suppliers WHERE s_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'suppliers' AS table_name, 'not_null' AS check_name, 's_nationkey' AS column_name, CAST((SELECT count(*) FROM suppliers WHERE s_nationkey IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'suppliers' AS table_name, 'unique' AS check_name, 's_suppkey' AS column_name, CAST((SELECT count(*) FROM (SELECT s_suppkey FROM suppliers WHERE s_suppkey IS NOT NULL GROUP BY s_suppkey HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'nations' AS table_name, 'not_null' AS check_name, 'n_nationkey' AS column_name, CAST((SELECT count(*) FROM nations WHERE n_nationkey IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'nations' AS table_name, 'not_null' AS check_name, 'n_name' AS column_name, CAST((SELECT count(*) FROM nations WHERE n_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'nations' AS table_name, 'not_null' AS check_name, 'n_regionkey' AS column_name, CAST((SELECT count(*) FROM nations WHERE n_regionkey IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'nations' AS table_name, 'unique' AS check_name, 'n_nationkey' AS column_name, CAST((SELECT count(*) FROM (SELECT n_nationkey FROM nations WHERE n_nationkey IS NOT NULL GROUP BY n_nationkey HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'parts' AS table_name, 'not_null' AS check_name, 'p_partkey' AS column_name, CAST((SELECT count(*) FROM parts WHERE p_partkey IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'parts' AS table_name, 'not_null' AS check_name, 'p_name' AS column_name, CAST((SELECT count(*) FROM parts WHERE p_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'parts' AS table_name, 'unique' AS check_name, 'p_partkey' AS column_name, CAST((SELECT count(*) FROM (SELECT p_partkey FROM parts WHERE p_partkey IS NOT NULL GROUP BY p_partkey HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 'partsupp' AS table_name, 'not_null' AS check_name, 'ps_partkey' AS column_name, CAST((SELECT count(*) FROM partsupp WHERE ps_partkey IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'partsupp' AS table_name, 'not_null' AS check_name, 'ps_suppkey' AS column_name, CAST((SELECT count(*) FROM partsupp WHERE ps_suppkey IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'regions' AS table_name, 'not_null' AS check_name, 'r_regionkey' AS column_name, CAST((SELECT count(*) FROM regions WHERE r_regionkey IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'regions' AS table_name, 'not_null' AS check_name, 'r_name' AS column_name, CAST((SELECT count(*) FROM regions WHERE r_name IS NULL) AS BIGINT) AS failures
UNION ALL
SELECT 'regions' AS table_name, 'unique' AS check_name, 'r_regionkey' AS column_name, CAST((SELECT count(*) FROM (SELECT r_regionkey FROM regions WHERE r_regionkey IS NOT NULL GROUP BY r_regionkey HAVING count(*) > 1)) AS BIGINT) AS failures
)
SELECT table_name, check_name, column_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM v
