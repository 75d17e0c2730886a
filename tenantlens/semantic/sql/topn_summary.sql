SELECT (row_number() OVER (ORDER BY part_count DESC, c_custkey))::INT AS place, *
FROM (SELECT c_custkey, c_name, count(DISTINCT l_partkey) AS part_count,
             sum(l_extendedprice * (1 - l_discount)) AS revenue
      FROM related_lines WHERE c_custkey IS NOT NULL GROUP BY ALL)
QUALIFY place <= 100
