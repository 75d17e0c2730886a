-- The pages of every readable fetch, with their config and filters where those are readable.
SELECT item_id AS report_id, fetched_at, is_newest, (n - 1)::INT AS page_pos, page,
       page->>'name' AS page_id, page->>'displayName' AS page_name,
       CASE WHEN try(json_type(page->>'config')) = 'OBJECT' THEN page->>'config' END AS config,
       CASE WHEN try(json_type(page->>'filters')) = 'ARRAY' THEN page->>'filters' END AS filters
FROM (SELECT * EXCLUDE (doc), unnest(doc->'$.sections[*]') AS page,
             generate_subscripts(doc->'$.sections[*]', 1) AS n
      FROM decoded_fetches WHERE file_path = 'report.json')
