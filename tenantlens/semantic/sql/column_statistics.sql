WITH counted AS (
    SELECT 'lineitem' AS table_name, count(DISTINCT COLUMNS(*)) FROM lineitem
    UNION ALL BY NAME SELECT 'orders' AS table_name, count(DISTINCT COLUMNS(*)) FROM orders
    UNION ALL BY NAME SELECT 'customer' AS table_name, count(DISTINCT COLUMNS(*)) FROM customer
    UNION ALL BY NAME SELECT 'nation' AS table_name, count(DISTINCT COLUMNS(*)) FROM nation
    UNION ALL BY NAME SELECT 'region' AS table_name, count(DISTINCT COLUMNS(*)) FROM region
    UNION ALL BY NAME SELECT 'part' AS table_name, count(DISTINCT COLUMNS(*)) FROM part
    UNION ALL BY NAME SELECT 'supplier' AS table_name, count(DISTINCT COLUMNS(*)) FROM supplier)
SELECT *, (row_number() OVER (ORDER BY cardinality DESC, table_name, column_name))::INT
           AS cardinality_rank
FROM counted UNPIVOT (cardinality FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
