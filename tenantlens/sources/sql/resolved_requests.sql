-- Every request once, with its turn and the items that its names stand for.
SELECT r.*, row_number() OVER (ORDER BY requested_at, request_id) AS turn,
       (SELECT min(item_id) FROM workspace_items i
        WHERE i.workspace_id = r.workspace_id AND item_type = 'SemanticModel'
          AND display_name = r.model_name) AS model_id,
       (SELECT min(item_id) FROM workspace_items i
        WHERE i.workspace_id = r.workspace_id AND item_type = 'Report'
          AND display_name = r.report_name) AS report_id
FROM (SELECT DISTINCT * FROM job_requests) r
