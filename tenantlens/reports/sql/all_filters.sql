-- The filters of all three levels.
WITH entries AS (
    SELECT 'report' AS level, report_id, unnest(try((doc->>'filters')->'$[*]')) AS f
    FROM report_documents
    UNION ALL BY NAME
    SELECT 'page' AS level, report_id, page_id, page_name, unnest(filters->'$[*]') AS f
    FROM fetched_pages WHERE is_newest
    UNION ALL BY NAME
    SELECT 'visual' AS level, report_id, page_id, page_name, config->>'name' AS visual_id,
           (config->>'$.singleVisual.vcObjects.title[0].properties.text.expr.Literal.Value')[2:-2]
               AS visual_title,
           unnest(filters->'$[*]') AS f
    FROM fetched_containers WHERE is_newest AND config IS NOT NULL),
named AS (
    SELECT *, f->'$.expression.HierarchyLevel.Expression.Hierarchy' AS hierarchy,
           (hierarchy->>'Hierarchy') || '.' || (f->>'$.expression.HierarchyLevel.Level') AS h,
           f->>'$.expression.Measure.Property' AS m,
           f->>'$.expression.Column.Property' AS c
    FROM entries)
SELECT level, report_id, page_id, page_name, visual_id, visual_title,
       f->>'name' AS filter_name, f->>'type' AS filter_type, coalesce(h, m, c) AS object_name,
       CASE WHEN h IS NOT NULL THEN 'Hierarchy' WHEN m IS NOT NULL THEN 'Measure'
            WHEN c IS NOT NULL THEN 'Column' END AS object_type,
       (CASE object_type WHEN 'Hierarchy' THEN hierarchy
                         WHEN 'Measure' THEN f->'$.expression.Measure'
                         WHEN 'Column' THEN f->'$.expression.Column' END
        )->>'$.Expression.SourceRef.Entity' AS table_name,
       coalesce((f->>'isHiddenInViewMode') = 'true', false) AS hidden,
       coalesce((f->>'isLockedInViewMode') = 'true', false) AS locked
FROM named
