SELECT o_custkey AS customer_id,
       dense_rank() OVER (PARTITION BY o_custkey
                          ORDER BY o_orderdate DESC NULLS LAST, o_orderkey)::INTEGER AS order_no,
       o_orderkey AS order_id, o_orderdate AS order_date, l_quantity AS quantity,
       p_name AS product_name, p_retailprice AS price
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN part ON l_partkey = p_partkey
WHERE o_custkey IS NOT NULL
