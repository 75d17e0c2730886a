-- The workspaces that have a capacity.
SELECT workspace_id, workspace_name, c.*
FROM workspaces w JOIN capacities c ON upper(w.capacity_id) = upper(c.capacity_id)
QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY c.capacity_id) = 1
