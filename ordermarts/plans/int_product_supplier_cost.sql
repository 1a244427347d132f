SELECT ps.ps_partkey AS part_key, ps.ps_suppkey AS supplier_key, p.p_name AS part_name,
       p.p_mfgr AS manufacturer, p.p_brand AS brand, p.p_type AS part_type, p.p_size AS part_size,
       p.p_container AS container, p.p_retailprice AS retail_price,
       ps.ps_supplycost AS supply_cost, ps.ps_availqty AS available_quantity,
       s.s_name AS supplier_name, s.s_nationkey AS nation_key, s.s_phone AS supplier_phone,
       s.s_acctbal AS supplier_acctbal
FROM partsupp ps
JOIN parts p ON ps.ps_partkey = p.p_partkey
JOIN suppliers s ON ps.ps_suppkey = s.s_suppkey
