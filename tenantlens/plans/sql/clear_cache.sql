SELECT request_id, count(item_id) AS match_count,
       CASE WHEN match_count = 1 THEN min(item_id) END AS model_id,
       if(match_count = 1, concat('Cache cleared for dataset ''', model_name, '''.'),
          concat('Dataset ''', model_name, ''' does not exist in this workspace.')) AS message
FROM resolved_requests r LEFT JOIN workspace_items i
  ON i.workspace_id = r.workspace_id AND item_type = 'SemanticModel' AND display_name = model_name
WHERE job_name = 'clear_cache' GROUP BY request_id, model_name
