-- Every line with the rows that the active relationships lead to.
SELECT * FROM lineitem
LEFT JOIN part ON l_partkey = p_partkey
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN related_customers ON o_custkey = c_custkey
