WITH costs AS (
  SELECT ps_partkey, ps_suppkey, min(ps_supplycost) AS cost FROM partsupp GROUP BY 1, 2
), sold AS (
  SELECT l_partkey, l_suppkey, sum(l_quantity) AS quantity FROM order_lines GROUP BY 1, 2
), cheaper AS (
  SELECT s.l_partkey, s.l_suppkey, s.quantity, own.cost AS own_cost, o.ps_suppkey, o.cost,
         row_number() OVER (PARTITION BY s.l_partkey, s.l_suppkey ORDER BY o.cost, o.ps_suppkey) AS place
  FROM sold s
  JOIN costs own ON own.ps_partkey = s.l_partkey AND own.ps_suppkey = s.l_suppkey
  JOIN costs o ON o.ps_partkey = s.l_partkey AND o.ps_suppkey <> s.l_suppkey AND o.cost < own.cost
)
SELECT l_partkey AS part_key, l_suppkey AS supplier_key, CAST(quantity AS DOUBLE) AS quantity_sold, own_cost AS unit_cost,
       ps_suppkey AS best_supplier_key, cost AS best_unit_cost, CAST((own_cost - cost) * quantity AS DOUBLE) AS potential_saving
FROM cheaper WHERE place = 1
