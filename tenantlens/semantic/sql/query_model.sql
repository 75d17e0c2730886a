SELECT c_mktsegment, o_orderstatus, count(*) AS order_count, max(o_totalprice) AS largest_order
FROM orders LEFT JOIN customer ON o_custkey = c_custkey GROUP BY ALL
