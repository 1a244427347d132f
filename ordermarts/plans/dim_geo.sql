SELECT n.n_nationkey AS nation_key, n.n_name AS nation_name, n.n_comment AS nation_comment,
       r.r_regionkey AS region_key, r.r_name AS region_name, r.r_comment AS region_comment
FROM nations n
LEFT JOIN regions r ON n.n_regionkey = r.r_regionkey
