SELECT report_id, display_name AS report_name,
       len(doc->'$.sections[*]')::INT AS page_count,
       len(doc->'$.publicCustomVisuals[*]')::INT AS custom_visual_count,
       (SELECT count(*)::INT FROM report_themes_and_images t
        WHERE t.report_id = d.report_id AND resource_kind = 'theme') AS theme_count,
       (SELECT count(*)::INT FROM report_themes_and_images t
        WHERE t.report_id = d.report_id AND resource_kind = 'image') AS image_count,
       coalesce(try(json_array_length(doc->>'filters')), 0)::INT AS report_filter_count
FROM report_documents d LEFT JOIN workspace_items ON item_id = report_id
WHERE doc IS NOT NULL
