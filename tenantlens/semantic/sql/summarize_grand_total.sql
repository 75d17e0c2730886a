SELECT sum(l_extendedprice * (1 - l_discount)) AS revenue, avg(l_discount) AS avg_discount,
       count(DISTINCT l_orderkey) AS order_count,
       revenue / nullif(order_count, 0) AS revenue_per_order
FROM lineitem
