WITH members AS (
    SELECT request_id, model_id, p.table_name, object_name AS column_name
    FROM resolved_requests
    JOIN (SELECT model_id, unnest(perspective_list, max_depth := 2) FROM model_catalogs) p
    USING (model_id, perspective_name)
    WHERE job_name = 'warm_perspective' AND object_type = 'Column'
      AND p.table_name IS NOT NULL AND object_name IS NOT NULL),
inside AS (
    SELECT request_id, l.*
    FROM resolved_requests r JOIN listed_relationships l USING (model_id)
    WHERE add_keys
      AND from_table IN (SELECT m.table_name FROM members m WHERE m.request_id = r.request_id)
      AND to_table IN (SELECT m.table_name FROM members m WHERE m.request_id = r.request_id))
SELECT *, '''' || table_name || '''[' || column_name || ']' AS dax_object_name
FROM (SELECT * FROM members
      UNION SELECT request_id, model_id, from_table, from_column FROM inside
      UNION SELECT request_id, model_id, to_table, to_column FROM inside)
WHERE column_name IS NOT NULL
