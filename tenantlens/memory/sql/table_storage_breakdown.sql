WITH parts AS (
    SELECT model_id, dimension_name AS table_name, structure_kind AS kind, used_size AS bytes
    FROM owned_segments
    UNION ALL
    SELECT model_id, dimension_name, 'dictionary',
           if(column_type = 'BASIC_DATA', coalesce(dictionary_size, 0), 0)
    FROM (SELECT DISTINCT * FROM storage_columns))
SELECT model_id, table_name,
       sum(if(kind = 'data', bytes, 0))::BIGINT AS data_size,
       sum(if(kind = 'dictionary', bytes, 0))::BIGINT AS dictionary_size,
       sum(if(kind = 'column_hierarchy', bytes, 0))::BIGINT AS column_hierarchy_size,
       sum(if(kind = 'relationship', bytes, 0))::BIGINT AS relationship_size,
       sum(if(kind = 'user_hierarchy', bytes, 0))::BIGINT AS user_hierarchy_size,
       sum(bytes)::BIGINT AS total_size,
       total_size / nullif(sum(total_size) OVER (PARTITION BY model_id), 0) AS model_share
FROM parts GROUP BY model_id, table_name
