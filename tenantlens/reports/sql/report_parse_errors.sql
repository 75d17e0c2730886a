WITH elements AS (
    SELECT report_id, 'visual' AS level, page_pos, visual_pos, page_id, box AS element
    FROM fetched_containers WHERE is_newest
    UNION ALL
    SELECT report_id, 'page', page_pos, NULL, page_id, page FROM fetched_pages WHERE is_newest
    UNION ALL
    SELECT report_id, 'report', NULL, NULL, NULL, doc FROM report_documents)
SELECT report_id, level || '_' || member AS scope, page_pos, visual_pos, page_id
FROM (SELECT *, unnest(['config', 'filters']) AS member, unnest(['OBJECT', 'ARRAY']) AS kind
      FROM elements)
WHERE (element->>member) IS NOT NULL AND try(json_type(element->>member)) IS DISTINCT FROM kind
UNION ALL
SELECT report_id, 'definition', NULL, NULL, NULL FROM report_documents WHERE doc IS NULL
