-- DuckDB's JSON parser has other limits than Spark's, so this states only the reasons of damage.
SELECT DISTINCT item_id, f.workspace_id, file_path, fetched_at,
       CASE WHEN payload IS NULL THEN 'no_payload' WHEN content IS NULL THEN 'not_base64'
            WHEN try(decode(content)) IS NULL THEN 'not_utf8' ELSE 'not_a_json_object' END AS reason
FROM decoded_fetches f
JOIN (SELECT *, try(from_base64(translate(payload, E'\r\n', ''))) AS content FROM item_definitions)
     USING (item_id, file_path, fetched_at)
WHERE is_newest AND doc IS NULL AND file_path IN ('report.json', 'model.bim')
