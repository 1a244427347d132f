SELECT s.s_suppkey AS supplier_key, s.s_name AS supplier_name, s.s_address AS supplier_address,
       s.s_phone AS supplier_phone, s.s_acctbal AS account_balance,
       s.s_comment AS supplier_comment, n.n_nationkey AS nation_key, n.n_name AS nation_name,
       r.r_regionkey AS region_key, r.r_name AS region_name
FROM suppliers s
LEFT JOIN nations n ON s.s_nationkey = n.n_nationkey
LEFT JOIN regions r ON n.n_regionkey = r.r_regionkey
