SELECT report_id, page_id, page_name, link->>'source' AS source_visual_id,
       link->>'target' AS target_visual_id, trunc((link->>'type')::DOUBLE)::INT AS type_id,
       CASE type_id WHEN 0 THEN 'blank' WHEN 1 THEN 'Filter' WHEN 2 THEN 'Highlight'
                    WHEN 3 THEN 'None' END AS interaction_type
FROM (SELECT *, unnest(config->'$.relationships[*]') AS link FROM fetched_pages WHERE is_newest)
