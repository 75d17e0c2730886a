SELECT i.item_id AS model_id, i.workspace_id, display_name AS model_name,
       CASE WHEN fetched_at IS NULL THEN 'missing' WHEN doc IS NULL THEN 'unreadable'
            ELSE 'ok' END AS status,
       fetched_at, doc AS model_json
FROM workspace_items i
LEFT JOIN decoded_fetches f ON f.item_id = i.item_id AND file_path = 'model.bim' AND is_newest
WHERE item_type = 'SemanticModel'
