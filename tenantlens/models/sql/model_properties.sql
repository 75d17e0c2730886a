SELECT model_id, workspace_id, model_name,
       (model_json->>'compatibilityLevel')::INT AS compatibility_level,
       model_json->>'$.model.defaultMode' AS default_mode,
       model_json->>'$.model.directLakeBehavior' AS direct_lake_behavior,
       len(model_json->'$.model.tables[*]')::INT AS table_count,
       len(model_json->'$.model.relationships[*]')::INT AS relationship_count,
       len(model_json->'$.model.tables[*].columns[*]')::INT AS column_count,
       len(model_json->'$.model.tables[*].measures[*]')::INT AS measure_count
FROM get_model_definition
