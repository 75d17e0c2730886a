SELECT *, EXISTS (SELECT 1 FROM report_visuals v
                  WHERE v.report_id = c.report_id AND NOT is_group
                    AND visual_type = custom_visual_name) AS used_in_report
FROM (SELECT report_id, unnest(doc->>'$.publicCustomVisuals[*]') AS custom_visual_name
      FROM report_documents) c
