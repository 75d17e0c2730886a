-- Every use of a field by a visual or a filter, with the model its report is bound to.
SELECT uses.*, bound_model_id AS model_id
FROM (SELECT report_id, page_id, visual_id, object_type, table_name, object_name, false AS in_filter
      FROM report_visual_objects
      UNION ALL
      SELECT report_id, NULL, NULL, object_type, table_name, object_name, true
      FROM all_filters) uses
LEFT JOIN workspace_items ON item_id = report_id
WHERE table_name IS NOT NULL AND object_name IS NOT NULL
