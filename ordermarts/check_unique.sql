SELECT ps_partkey AS value, count(*) AS occurrences
FROM partsupp WHERE ps_partkey IS NOT NULL
GROUP BY ps_partkey HAVING count(*) > 1
