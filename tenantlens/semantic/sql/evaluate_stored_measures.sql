SELECT r_name, sum(l_extendedprice * (1 - l_discount)) AS revenue, sum(l_quantity) AS quantity,
       avg(l_discount) AS avg_discount, nullif(count(DISTINCT l_orderkey), 0) AS order_count,
       CASE WHEN order_count > 0 THEN count(DISTINCT l_partkey) END AS part_count,
       sum(o_totalprice) AS order_total, nullif(count(c_custkey), 0) AS customer_count,
       revenue / order_count AS revenue_per_order
FROM related_facts GROUP BY r_name
HAVING coalesce(order_count, order_total, customer_count) IS NOT NULL
