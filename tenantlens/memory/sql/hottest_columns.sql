SELECT model_id,
       row_number() OVER (PARTITION BY model_id ORDER BY dictionary_temperature DESC NULLS LAST,
                          dimension_name, attribute_name) AS heat_rank,
       measure_group_name AS table_name, attribute_name AS column_name, datatype AS data_type,
       dictionary_size, dictionary_isresident AS is_resident,
       dictionary_temperature AS temperature, dictionary_last_accessed AS last_accessed
FROM (SELECT DISTINCT * FROM storage_columns WHERE column_type = 'BASIC_DATA' AND NOT isrownumber)
