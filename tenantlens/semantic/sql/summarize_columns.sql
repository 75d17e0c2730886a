SELECT r_name, c_mktsegment, p_type, sum(l_extendedprice * (1 - l_discount)) AS revenue,
       sum(l_quantity) AS quantity, avg(l_discount) AS avg_discount
FROM related_lines GROUP BY ALL HAVING coalesce(revenue, quantity, avg_discount) IS NOT NULL
