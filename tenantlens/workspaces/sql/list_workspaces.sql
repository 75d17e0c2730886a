SELECT * FROM workspaces
