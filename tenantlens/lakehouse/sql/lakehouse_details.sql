SELECT resource_id AS lakehouse_id, body->>'displayName' AS lakehouse_name, workspace_id,
       workspace_name, body->>'$.properties.oneLakeTablesPath' AS tables_path,
       body->>'$.properties.oneLakeFilesPath' AS files_path,
       body->>'$.properties.sqlEndpointProperties.connectionString' AS sql_endpoint,
       body->>'$.properties.sqlEndpointProperties.id' AS sql_endpoint_id,
       body->>'$.properties.sqlEndpointProperties.provisioningStatus' AS provisioning_status,
       E'let\n\tdatabase = Sql.Database("' || sql_endpoint || '", "' || sql_endpoint_id
           || E'")\nin\n\tdatabase' AS shared_expression
FROM current_answers
LEFT JOIN workspace_items ON item_id = resource_id LEFT JOIN workspaces USING (workspace_id)
WHERE endpoint = 'lakehouse'
