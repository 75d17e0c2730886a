SELECT model_id, object_type, table_name, object_name, count(DISTINCT report_id) AS report_count,
       count(DISTINCT [report_id, page_id, visual_id]) FILTER (WHERE NOT in_filter) AS visual_count,
       count(*) FILTER (WHERE in_filter) AS filter_count
FROM report_field_uses WHERE model_id IS NOT NULL GROUP BY ALL
