WITH winners AS (
    SELECT workspace_id, request_id, upper(capacity_id) AS assigned
    FROM resolved_requests JOIN capacities USING (capacity_name) WHERE job_name = 'assign_capacity'
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY turn DESC, assigned) = 1)
SELECT workspace_id, upper(w.capacity_id) AS previous_capacity_id,
       coalesce(assigned, previous_capacity_id) AS capacity_id, request_id
FROM workspaces w LEFT JOIN winners USING (workspace_id)
