SELECT 'customer' AS table_name, 'c_custkey,c_mktsegment' AS column_names, count(*) AS row_count,
       count(DISTINCT (c_custkey, c_mktsegment)) AS combination_count
FROM customer
UNION ALL
SELECT 'lineitem', 'l_orderkey,l_returnflag,l_shipdate', count(*),
       count(DISTINCT (l_orderkey, l_returnflag, l_shipdate))
FROM lineitem
UNION ALL
SELECT 'orders', 'o_custkey,o_orderkey,o_orderpriority', count(*),
       count(DISTINCT (o_custkey, o_orderkey, o_orderpriority))
FROM orders
