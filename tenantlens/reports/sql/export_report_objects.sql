WITH written AS (
    SELECT report_id, 'summary' AS output_name FROM report_summary
    UNION ALL SELECT report_id, 'pages' FROM report_pages
    UNION ALL SELECT report_id, 'visuals' FROM report_visuals
    UNION ALL SELECT report_id, 'filters' FROM report_filters
    UNION ALL SELECT report_id, 'page_filters' FROM report_page_filters
    UNION ALL SELECT report_id, 'visual_filters' FROM report_visual_filters
    UNION ALL SELECT report_id, 'visual_objects' FROM report_visual_objects
    UNION ALL SELECT report_id, 'bookmarks' FROM report_bookmarks
    UNION ALL SELECT report_id, 'interactions' FROM report_interactions
    UNION ALL SELECT report_id, 'custom_visuals' FROM report_custom_visuals
    UNION ALL SELECT report_id, resource_kind || 's' FROM report_themes_and_images
    UNION ALL SELECT report_id, 'parse_errors' FROM report_parse_errors),
outputs AS (
    SELECT report_id, unnest([
        'summary', 'pages', 'visuals', 'filters', 'page_filters', 'visual_filters',
        'visual_objects', 'bookmarks', 'interactions', 'custom_visuals', 'themes', 'images',
        'parse_errors']) AS output_name
    FROM report_documents)
SELECT report_id, output_name, count(written.report_id) AS row_count
FROM outputs LEFT JOIN written USING (report_id, output_name) GROUP BY ALL
