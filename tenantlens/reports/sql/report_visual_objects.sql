WITH queries AS (
    SELECT report_id, page_pos, visual_pos, page_id, config->>'name' AS visual_id,
           config->'$.singleVisual.projections' AS roles,
           config->'$.singleVisual.prototypeQuery' AS q
    FROM fetched_containers
    WHERE is_newest AND json_type(roles) = 'OBJECT'
      AND json_type(q, '$.From') = 'ARRAY' AND json_type(q, '$.Select') = 'ARRAY'),
entries AS (SELECT * EXCLUDE (q, roles), unnest(q->'$.Select[*]') AS entry FROM queries),
nodes AS (
    SELECT * EXCLUDE (entry), unnest([
        {node: entry->'Column', object_type: 'Column', sparkline: false},
        (entry->'Measure', 'Measure', false),
        (entry->'HierarchyLevel', 'Hierarchy', false),
        (entry->'$.Aggregation.Expression.Column', 'Column', false),
        (entry->'$.SparklineData.Measure.Measure', 'Measure', true),
        (entry->'$.SparklineData.Measure.Aggregation.Expression.Column', 'Column', true)
    ], max_depth := 2) FROM entries
    UNION ALL
    SELECT * EXCLUDE (entry), unnest(entry->'$.SparklineData.Groupings[*].Column'), 'Column', true
    FROM entries),
shown AS (
    SELECT *, if(object_type = 'Hierarchy', node->'$.Expression.Hierarchy', node) AS owner,
           if(object_type = 'Hierarchy', (owner->>'Hierarchy') || '.' || (node->>'Level'),
              node->>'Property') AS object_name,
           owner->>'$.Expression.SourceRef.Source' AS source
    FROM nodes),
aliases AS (
    SELECT report_id, page_pos, visual_pos, a->>'Name' AS source, a->>'Entity' AS table_name
    FROM (SELECT *, unnest(q->'$.From[*]') AS a FROM queries)),
placed AS (
    SELECT report_id, page_pos, visual_pos, role, p->>'queryRef' AS ref, p->>'active' AS flag
    FROM (SELECT *, unnest(members->'$[*]') AS p
          FROM (SELECT *, unnest(json_keys(roles)) AS role, unnest(roles->'$.*') AS members
                FROM queries)))
SELECT report_id, page_id, visual_id, role AS data_point_location, object_name, object_type,
       table_name, coalesce(flag = 'true', false) AS active, sparkline
FROM (SELECT *, table_name || '.' || object_name AS ref
      FROM shown LEFT JOIN aliases USING (report_id, page_pos, visual_pos, source))
LEFT JOIN placed USING (report_id, page_pos, visual_pos, ref)
WHERE object_name IS NOT NULL
