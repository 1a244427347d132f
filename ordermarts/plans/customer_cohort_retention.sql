WITH lines AS (
  SELECT l_orderkey, sum(l_extendedprice * (1 - l_discount)) AS net FROM order_lines GROUP BY 1
), orders AS (
  SELECT o_custkey, year(o_orderdate) * 4 + quarter(o_orderdate) - 1 AS q, coalesce(net, 0) AS net
  FROM order_headers LEFT JOIN lines ON l_orderkey = o_orderkey WHERE o_custkey IS NOT NULL
), firsts AS (
  SELECT o_custkey, min(q) AS first_q FROM orders GROUP BY 1
), sizes AS (
  SELECT first_q, count(*) AS cohort_size FROM firsts GROUP BY 1
), cells AS (
  SELECT first_q, q, count(DISTINCT o_custkey) AS active, sum(net) AS net FROM orders JOIN firsts USING (o_custkey) GROUP BY 1, 2
)
SELECT (first_q // 4) || '-Q' || (first_q % 4 + 1) AS cohort_quarter, CAST(q - first_q AS INTEGER) AS quarters_since_first, cohort_size,
       active AS active_customers, active / cohort_size AS retention_rate, CAST(net AS DOUBLE) AS net_revenue,
       CAST(sum(net) OVER (PARTITION BY first_q ORDER BY q) AS DOUBLE) / cohort_size AS revenue_per_customer_to_date
FROM cells JOIN sizes USING (first_q)
