SELECT request_id, workspace_id, report_id, model_id,
       CASE WHEN report_id IS NULL THEN 'missing_report' WHEN model_id IS NULL THEN 'missing_model'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN '{"datasetId":"' || model_id || '"}' END AS request_body
FROM resolved_requests WHERE job_name = 'rebind_report'
