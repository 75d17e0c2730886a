WITH lengths AS (SELECT model_id, len(COLUMNS('(.*)_list')) AS '\1' FROM model_catalogs)
SELECT model_id, listing, coalesce(entries, 0) AS row_count, entries IS NULL AS call_failed
FROM lengths UNPIVOT INCLUDE NULLS (entries FOR listing IN (COLUMNS(* EXCLUDE (model_id))))
UNION ALL
SELECT model_id, 'table', count(table_id), false
FROM model_catalogs LEFT JOIN model_tables USING (model_id) GROUP BY model_id
UNION ALL
SELECT model_id, 'column', count(column_id), false
FROM model_catalogs LEFT JOIN list_model_objects USING (model_id) GROUP BY model_id
