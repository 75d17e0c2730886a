WITH judged AS (
    SELECT request_id, workspace_id, model_name,
           coalesce(compatibility_level, 1604) AS compatibility_level,
           CASE WHEN coalesce(model_name, '') = '' THEN 'missing_name'
                WHEN workspace_name IS NULL THEN 'missing_workspace'
                WHEN turn < max(turn) OVER (PARTITION BY workspace_id, model_name) THEN 'replaced'
                ELSE 'ok' END AS status
    FROM resolved_requests LEFT JOIN workspaces USING (workspace_id)
    WHERE job_name = 'create_blank_model')
SELECT *, CASE WHEN status = 'ok' THEN to_json({createOrReplace: {
    object: {database: model_name},
    database: {name: model_name, compatibilityLevel: compatibility_level,
               model: {culture: 'en-US', defaultPowerBIDataSourceVersion: 'powerBI_V3'}}}})::VARCHAR
    END AS script
FROM judged
