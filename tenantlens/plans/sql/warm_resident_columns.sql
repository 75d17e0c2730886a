SELECT DISTINCT model_id, dimension_name AS table_name, attribute_name AS column_name,
       '''' || table_name || '''[' || column_name || ']' AS dax_object_name,
       true AS is_resident, dictionary_temperature AS temperature
FROM storage_columns WHERE column_type = 'BASIC_DATA' AND NOT isrownumber AND dictionary_isresident
