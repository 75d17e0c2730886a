WITH entries AS (
    SELECT request_id, requested_at, model_name, unnest(report_names) AS report_name,
           (generate_subscripts(report_names, 1) - 1)::INT AS report_pos,
           coalesce(report_workspace, workspace_id) AS report_home,
           coalesce(model_workspace, workspace_id) AS model_home
    FROM (SELECT DISTINCT * FROM rebind_requests)),
homes AS (
    SELECT workspace_id AS home, workspace_id AS id FROM workspaces
    UNION ALL
    SELECT workspace_name, min(workspace_id) FROM workspaces
    WHERE workspace_name NOT IN (SELECT workspace_id FROM workspaces) GROUP BY ALL),
named AS (
    SELECT workspace_id, item_type, display_name, min(item_id) AS id FROM workspace_items
    GROUP BY ALL),
resolved AS (
    SELECT request_id, requested_at, report_pos, rw.id AS report_workspace_id,
           mw.id AS model_workspace_id, r.id AS report_id, m.id AS model_id,
           CASE WHEN rw.id IS NULL THEN 'missing_report_workspace'
                WHEN mw.id IS NULL THEN 'missing_model_workspace'
                WHEN r.id IS NULL THEN 'missing_report'
                WHEN m.id IS NULL THEN 'missing_model' ELSE 'ok' END AS status
    FROM entries
    LEFT JOIN homes rw ON rw.home = report_home
    LEFT JOIN homes mw ON mw.home = model_home
    LEFT JOIN named r
        ON r.workspace_id = rw.id AND r.item_type = 'Report' AND r.display_name = report_name
    LEFT JOIN named m
        ON m.workspace_id = mw.id AND m.item_type = 'SemanticModel' AND m.display_name = model_name)
SELECT * EXCLUDE (requested_at),
       CASE WHEN status = 'ok' THEN '{"datasetId":"' || model_id || '"}' END AS request_body,
       status = 'ok' AND 1 = row_number() OVER (
           PARTITION BY report_id, status
           ORDER BY requested_at DESC, request_id DESC, report_pos DESC) AS is_final
FROM resolved
