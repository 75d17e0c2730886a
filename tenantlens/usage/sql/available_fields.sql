-- The fields that each model has.
SELECT model_id, 'Column' AS object_type, table_name, explicit_name AS object_name
FROM model_columns JOIN model_tables USING (model_id, table_id)
UNION SELECT model_id, 'Measure', table_name, measure_name FROM listed_measures
UNION SELECT model_id, 'Hierarchy', table_name, hierarchy_name || '.' || level_name
FROM listed_levels
