WITH per_order AS (
  SELECT h.o_orderkey, h.o_custkey, h.o_orderdate,
         (SELECT sum(l.l_extendedprice * (1 - l.l_discount)) FROM order_lines l
          WHERE l.l_orderkey = h.o_orderkey) AS net
  FROM order_headers h WHERE h.o_custkey IS NOT NULL
), c AS (
  SELECT o_custkey AS customer_key, max(o_orderdate) AS last_order,
         count(DISTINCT o_orderkey) AS frequency,
         CAST(coalesce(sum(net), 0) AS DOUBLE) AS monetary_value
  FROM per_order GROUP BY o_custkey
), s AS (
  SELECT c.customer_key, CAST(datediff('day', c.last_order, a.as_of) AS INTEGER) AS recency_days,
         CAST(c.frequency AS BIGINT) AS frequency, c.monetary_value
  FROM c CROSS JOIN (SELECT max(o_orderdate) AS as_of FROM order_headers) a
), scored AS (
  SELECT *,
         CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_key) AS INTEGER) AS recency_score,
         CAST(ntile(5) OVER (ORDER BY frequency, customer_key) AS INTEGER) AS frequency_score,
         CAST(ntile(5) OVER (ORDER BY monetary_value, customer_key) AS INTEGER) AS monetary_score
  FROM s
)
SELECT customer_key, recency_days, frequency, monetary_value, recency_score, frequency_score,
       monetary_score,
       CAST(100 * recency_score + 10 * frequency_score + monetary_score AS INTEGER) AS rfm_score,
       CASE WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'Champions'
            WHEN recency_score >= 3 AND frequency_score >= 3 THEN 'Loyal Customers'
            WHEN recency_score >= 4 AND frequency_score <= 2 THEN 'New Customers'
            WHEN recency_score <= 2 AND frequency_score >= 3 THEN 'At Risk'
            WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'Lost Customers'
            ELSE 'Needs Attention' END AS segment,
       (recency_score + frequency_score + monetary_score) / 3.0 AS health_score
FROM scored
