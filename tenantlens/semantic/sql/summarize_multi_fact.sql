SELECT n_name, c_mktsegment, sum(l_extendedprice * (1 - l_discount)) AS revenue,
       sum(o_totalprice) AS order_total, nullif(count(c_custkey), 0) AS customer_count
FROM related_facts GROUP BY ALL HAVING coalesce(revenue, order_total, customer_count) IS NOT NULL
