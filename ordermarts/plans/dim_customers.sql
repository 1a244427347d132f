SELECT c.c_custkey AS customer_key, c.c_name AS customer_name, c.c_address AS customer_address,
       c.c_phone AS customer_phone, c.c_acctbal AS account_balance,
       lower(c.c_mktsegment) AS market_segment,
       n.n_nationkey AS nation_key, n.n_name AS nation_name,
       r.r_regionkey AS region_key, r.r_name AS region_name
FROM customers c
LEFT JOIN nations n ON c.c_nationkey = n.n_nationkey
LEFT JOIN regions r ON n.n_regionkey = r.r_regionkey
