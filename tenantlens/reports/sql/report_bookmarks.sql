WITH saved AS (
    SELECT report_id, unnest(try((doc->>'config')->'$.bookmarks[*]')) AS b FROM report_documents),
sections AS (
    SELECT report_id, b->>'name' AS bookmark_id, b->>'displayName' AS bookmark_name,
           b->>'$.explorationState.activeSection' AS page_id,
           unnest(json_keys(b, '$.explorationState.sections')) AS section_id,
           unnest(b->'$.explorationState.sections.*') AS section
    FROM saved),
states AS (
    SELECT *, unnest(json_keys(section, '$.visualContainers')) AS visual_id,
           unnest(section->'$.visualContainers.*') AS state
    FROM sections)
SELECT report_id, bookmark_id, bookmark_name, page_id,
       (SELECT first(page_name ORDER BY page_pos) FROM fetched_pages p
        WHERE is_newest AND p.report_id = s.report_id AND p.page_id = s.page_id) AS page_name,
       section_id, visual_id,
       coalesce((state->>'$.singleVisual.display.mode') = 'hidden', false) AS visual_hidden
FROM states s
