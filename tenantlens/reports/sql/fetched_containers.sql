-- The visual containers of every readable fetch. One with a config is a visual.
SELECT report_id, fetched_at, is_newest, page_pos, page_id, page_name,
       (n - 1)::INT AS visual_pos, box,
       CASE WHEN try(json_type(box->>'config')) = 'OBJECT' THEN box->>'config' END AS config,
       CASE WHEN try(json_type(box->>'filters')) = 'ARRAY' THEN box->>'filters' END AS filters
FROM (SELECT * EXCLUDE (page, config, filters), unnest(page->'$.visualContainers[*]') AS box,
             generate_subscripts(page->'$.visualContainers[*]', 1) AS n
      FROM fetched_pages)
