WITH offers AS (
  SELECT l_orderkey, l_partkey, l_suppkey, l_quantity, l_extendedprice * (1 - l_discount) AS net FROM order_lines
), earned AS (
  SELECT o_custkey AS k, CAST(sum(net) AS DOUBLE) AS net, CAST(sum(net - l_quantity * ps_supplycost) AS DOUBLE) AS profit
  FROM offers JOIN order_headers ON o_orderkey = l_orderkey
  JOIN partsupp ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
  JOIN parts ON p_partkey = ps_partkey JOIN suppliers ON s_suppkey = ps_suppkey
  GROUP BY 1
), firsts AS (
  SELECT o_custkey AS k, year(min(o_orderdate)) AS y FROM order_headers WHERE o_custkey IS NOT NULL GROUP BY 1
), won AS (
  SELECT upper(trim(c_mktsegment)) AS s, y, count(*) AS won, sum(net) AS net, sum(profit) AS profit
  FROM firsts LEFT JOIN customers ON c_custkey = k LEFT JOIN earned USING (k) GROUP BY 1, 2
), spend AS (
  SELECT upper(trim(as_segment)) AS s, year(as_spenddate) AS y, sum(as_amount) AS spend FROM acquisition_spend GROUP BY 1, 2
), total AS (
  SELECT coalesce(won.s, spend.s) AS s, coalesce(won.y, spend.y) AS y, coalesce(CAST(spend AS DOUBLE), 0) AS spend,
         coalesce(won, 0) AS won, coalesce(net, 0) AS net, coalesce(profit, 0) AS profit
  FROM won FULL JOIN spend ON won.s IS NOT DISTINCT FROM spend.s AND won.y = spend.y
)
SELECT s AS market_segment, CAST(y AS INTEGER) AS acquisition_year, spend AS acquisition_spend, won AS customers_won,
       CASE WHEN won > 0 THEN spend / won END AS cost_per_customer, net AS net_revenue, profit,
       CASE WHEN won > 0 THEN profit / won END AS profit_per_customer,
       CASE WHEN spend > 0 THEN (profit - spend) / spend END AS return_on_investment
FROM total
