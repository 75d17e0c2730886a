-- Every distinct fetch of a definition file; `doc` is null if it is unreadable.
SELECT item_id, workspace_id, file_path, fetched_at,
       CASE WHEN try(json_type(content)) = 'OBJECT' THEN content END AS doc,
       fetched_at = max(fetched_at) OVER (PARTITION BY item_id, file_path) AS is_newest
FROM (SELECT DISTINCT *, try(decode(from_base64(translate(payload, E'\r\n', '')))) AS content
      FROM item_definitions)
