SELECT *, (SELECT count(*) FROM placed_workspaces w WHERE w.capacity_id = c.capacity_id)
           AS workspace_count
FROM capacities c
