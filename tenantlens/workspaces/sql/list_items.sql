SELECT i.*, workspace_name FROM workspace_items i LEFT JOIN workspaces USING (workspace_id)
