-- The rows of the three measured tables, stacked, each with its customer's attributes.
SELECT r_name, n_name, c_mktsegment, COLUMNS('^l_') FROM related_lines
UNION ALL BY NAME
SELECT r_name, n_name, c_mktsegment, o_totalprice
FROM orders LEFT JOIN related_customers ON o_custkey = c_custkey
UNION ALL BY NAME
SELECT r_name, n_name, c_mktsegment, c_custkey FROM related_customers
