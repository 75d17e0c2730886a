SELECT workspace_id, workspace_name, upper(capacity_id) AS capacity_id, sku, region_name,
       capacity_state, row_number() OVER (ORDER BY workspace_name, workspace_id) AS name_rank
FROM placed_workspaces
