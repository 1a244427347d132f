SELECT c_custkey AS customer_key, c_name AS customer_name, c_address AS customer_address,
       c_nationkey AS nation_key, c_phone AS customer_phone, c_acctbal AS account_balance,
       c_mktsegment AS market_segment, c_comment AS customer_comment
FROM customers
