WITH winners AS (
    SELECT * FROM resolved_requests WHERE job_name = 'rebind_report' AND model_id IS NOT NULL
    QUALIFY turn = max(turn) OVER (PARTITION BY report_id))
SELECT item_id AS report_id, bound_model_id AS previous_model_id,
       coalesce(w.model_id, bound_model_id) AS model_id, request_id,
       coalesce(w.model_id, bound_model_id) IS DISTINCT FROM bound_model_id AS changed
FROM workspace_items LEFT JOIN winners w ON w.report_id = item_id
WHERE item_type = 'Report'
