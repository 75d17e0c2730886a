SELECT resource_id AS lakehouse_id, workspace_name, display_name AS lakehouse_name,
       t->>'name' AS table_name, t->>'type' AS table_type, t->>'location' AS table_location,
       t->>'format' AS table_format
FROM (SELECT resource_id, unnest(body->'$.data[*]') AS t
      FROM current_answers WHERE endpoint = 'lakehouse_tables')
LEFT JOIN workspace_items ON item_id = resource_id LEFT JOIN workspaces USING (workspace_id)
