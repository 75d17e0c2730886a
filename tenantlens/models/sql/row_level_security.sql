WITH rules AS (
    SELECT model_id, role_name, unnest(rule_list, max_depth := 2)
    FROM (SELECT model_id, unnest(role_list, max_depth := 2) FROM model_catalogs))
SELECT *, EXISTS (SELECT 1 FROM model_tables t
                  WHERE t.model_id = r.model_id AND t.table_name = r.table_name) AS table_exists
FROM rules r
