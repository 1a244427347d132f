SELECT l.l_orderkey AS order_key, l.l_linenumber AS line_number, l.l_partkey AS part_key,
       l.l_suppkey AS supplier_key, o.o_custkey AS customer_key, o.o_orderdate AS order_date,
       o.o_orderstatus AS order_status, o.o_orderpriority AS order_priority, o.o_clerk AS clerk,
       o.o_shippriority AS ship_priority, l.l_quantity AS quantity,
       l.l_extendedprice AS extended_price, l.l_discount AS discount, l.l_tax AS tax,
       l.l_returnflag AS return_flag, l.l_linestatus AS line_status, l.l_shipdate AS ship_date,
       l.l_commitdate AS commit_date, l.l_receiptdate AS receipt_date,
       l.l_shipinstruct AS ship_instruct, l.l_shipmode AS ship_mode
FROM order_lines l
JOIN order_headers o ON l.l_orderkey = o.o_orderkey
