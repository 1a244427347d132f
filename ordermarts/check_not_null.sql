SELECT * FROM order_headers WHERE o_custkey IS NULL
