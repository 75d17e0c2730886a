SELECT item_id AS report_id, i.workspace_id, display_name AS report_name,
       CASE WHEN fetched_at IS NULL THEN 'missing' WHEN doc IS NULL THEN 'unreadable'
            ELSE 'ok' END AS status,
       fetched_at, doc AS report_json
FROM workspace_items i LEFT JOIN report_documents d ON item_id = d.report_id
WHERE item_type = 'Report'
