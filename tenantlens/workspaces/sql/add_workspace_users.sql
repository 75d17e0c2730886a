SELECT workspace_id, lower(r.user_email) AS user_email, arg_max(r.role_name, turn) AS role_name,
       arg_max(request_id, turn) AS request_id, min(requested_at) AS added_at
FROM resolved_requests r JOIN workspaces USING (workspace_id)
WHERE job_name = 'add_user' AND r.user_email IS NOT NULL AND r.role_name IS NOT NULL
GROUP BY ALL
