WITH needed (model_id, table_name, column_name) AS (
    SELECT model_id, table_name, object_name FROM report_field_uses WHERE object_type = 'Column'
    UNION SELECT model_id, from_table, from_column FROM listed_relationships
    UNION SELECT model_id, to_table, to_column FROM listed_relationships
    UNION SELECT model_id, table_name, level_name FROM listed_levels),
formulas (model_id, formula) AS (
    SELECT model_id, measure_expression FROM listed_measures
    UNION SELECT model_id, filter_expression FROM row_level_security)
SELECT model_id, column_id, table_name, column_name, total_size, is_resident
FROM column_sizes c ANTI JOIN needed USING (model_id, table_name, column_name)
WHERE NOT EXISTS (SELECT 1 FROM formulas f WHERE f.model_id = c.model_id
                  AND contains(formula, '[' || replace(c.column_name, ']', ']]') || ']'))
