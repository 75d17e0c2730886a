WITH data AS (
    SELECT model_id, owner_id AS column_id, dimension_name AS table_name,
           sum(used_size)::BIGINT AS data_size,
           first(used_size ORDER BY segment_number, used_size) AS first_segment_size
    FROM owned_segments WHERE structure_kind = 'data' GROUP BY ALL),
indexes AS (
    SELECT model_id, owner_id AS column_id, sum(used_size)::BIGINT AS index_size
    FROM owned_segments WHERE structure_kind = 'column_hierarchy' GROUP BY ALL),
dictionaries AS (
    SELECT DISTINCT *, dimension_name AS table_name, attribute_name AS explicit_name
    FROM storage_columns WHERE column_type = 'BASIC_DATA' AND NOT isrownumber)
SELECT model_id, column_id, table_name, explicit_name AS column_name, data_size,
       first_segment_size, dictionary_size, coalesce(index_size, 0) AS hierarchy_size,
       coalesce(data_size, 0) + coalesce(dictionary_size, 0) + hierarchy_size AS total_size,
       dictionary_isresident AS is_resident, dictionary_temperature AS temperature,
       dictionary_last_accessed AS last_accessed
FROM model_columns JOIN model_tables USING (model_id, table_id)
LEFT JOIN data USING (model_id, column_id, table_name)
LEFT JOIN indexes USING (model_id, column_id)
LEFT JOIN dictionaries USING (model_id, table_name, explicit_name)
WHERE explicit_name IS NOT NULL AND column_kind != 'RowNumber'
