WITH curable AS (
    SELECT model_id,
           [f.table_name FOR f IN coalesce(fallback_list, [])
            IF f.fallback_reason IN (1, 4) AND f.table_name IS NOT NULL] AS named,
           nullif(list_filter(named, lambda name, n: list_position(named, name) = n), []) AS names
    FROM model_catalogs)
SELECT model_id, coalesce(len(names), 0)::INT AS table_count,
       array_to_string(names, ', ') AS tables_string,
       CASE WHEN table_count > 0 THEN 'full' END AS refresh_type,
       to_json([{'table': name} FOR name IN names])::VARCHAR AS objects_json,
       CASE WHEN table_count = 0 THEN 'No tables in your dataset need framing.' END AS message
FROM curable
