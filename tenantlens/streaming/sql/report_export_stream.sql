SELECT report_id, page_pos, fetched_at, page_id, page_name,
       len(page->'$.visualContainers[*]')::INT AS visual_count
FROM fetched_pages p
WHERE fetched_at = (SELECT max(fetched_at) FROM decoded_fetches
                    WHERE item_id = p.report_id AND file_path = 'report.json' AND doc IS NOT NULL)
