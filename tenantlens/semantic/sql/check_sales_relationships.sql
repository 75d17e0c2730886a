WITH links (from_table, from_column, to_table, to_column) AS (
    VALUES ('lineitem', 'l_orderkey', 'orders', 'o_orderkey'),
           ('lineitem', 'l_partkey', 'part', 'p_partkey'),
           ('lineitem', 'l_suppkey', 'supplier', 's_suppkey'),
           ('orders', 'o_custkey', 'customer', 'c_custkey'),
           ('customer', 'c_nationkey', 'nation', 'n_nationkey'),
           ('supplier', 's_nationkey', 'nation', 'n_nationkey'),
           ('nation', 'n_regionkey', 'region', 'r_regionkey'),
           ('orders', 'o_orderkey', 'lineitem', 'l_orderkey')),
cells (column_name, key) AS (
    SELECT unnest(['l_orderkey', 'l_partkey', 'l_suppkey']),
           unnest([l_orderkey, l_partkey, l_suppkey]) FROM lineitem
    UNION ALL SELECT unnest(['o_orderkey', 'o_custkey']), unnest([o_orderkey, o_custkey])
              FROM orders
    UNION ALL SELECT unnest(['c_custkey', 'c_nationkey']), unnest([c_custkey, c_nationkey])
              FROM customer
    UNION ALL SELECT unnest(['s_suppkey', 's_nationkey']), unnest([s_suppkey, s_nationkey])
              FROM supplier
    UNION ALL SELECT unnest(['n_nationkey', 'n_regionkey']), unnest([n_nationkey, n_regionkey])
              FROM nation
    UNION ALL SELECT 'p_partkey', p_partkey FROM part
    UNION ALL SELECT 'r_regionkey', r_regionkey FROM region),
tallies AS (SELECT column_name, key, count(*) AS uses FROM cells GROUP BY ALL),
repeats AS (
    SELECT column_name, count(*) AS repeated FROM tallies
    WHERE uses > 1 AND key IS NOT NULL GROUP BY ALL)
SELECT from_table, from_column, to_table, to_column,
       coalesce(sum(many.uses), 0)::BIGINT AS row_count,
       coalesce(sum(many.uses) FILTER (WHERE many.key IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(many.uses) FILTER (WHERE many.key IS NOT NULL AND one.key IS NULL), 0)::BIGINT
           AS orphan_rows,
       count(many.key) FILTER (WHERE one.key IS NULL) AS orphan_keys,
       coalesce(max(repeated), 0) AS duplicate_keys,
       orphan_keys + duplicate_keys = 0 AS is_valid
FROM links
     LEFT JOIN tallies many ON many.column_name = from_column
     LEFT JOIN tallies one ON one.column_name = to_column AND one.key = many.key
     LEFT JOIN repeats ON repeats.column_name = to_column
GROUP BY from_table, from_column, to_table, to_column
