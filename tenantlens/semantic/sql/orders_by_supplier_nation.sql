SELECT n_name, o_orderpriority, count(DISTINCT l_orderkey) AS order_count
FROM lineitem
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN supplier ON l_suppkey = s_suppkey
LEFT JOIN nation ON s_nationkey = n_nationkey
GROUP BY ALL
