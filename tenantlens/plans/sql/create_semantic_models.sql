SELECT request_id, workspace_id, model_name,
       CASE WHEN coalesce(model_name, '') = '' THEN 'missing_name'
            WHEN workspace_name IS NULL THEN 'missing_workspace'
            WHEN try(json_type(file_text)) IS DISTINCT FROM 'OBJECT' THEN 'bad_file'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN base64(encode(file_text)) END AS bim_payload,
       CASE WHEN status = 'ok' THEN base64(encode('{"version": "1.0", "settings": {}}'))
       END AS settings_payload,
       CASE WHEN status = 'ok' THEN to_json({
           displayName: model_name, type: 'SemanticModel', definition: {parts: [
               {path: 'model.bim', payload: bim_payload, payloadType: 'InlineBase64'},
               ('definition.pbidataset', settings_payload, 'InlineBase64')]}})::VARCHAR
       END AS request_body
FROM resolved_requests LEFT JOIN workspaces USING (workspace_id) WHERE job_name = 'create_model'
