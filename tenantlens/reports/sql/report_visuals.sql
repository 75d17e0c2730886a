WITH installed AS (
    SELECT report_id, doc->>'$.publicCustomVisuals[*]' AS customs FROM report_documents)
SELECT report_id, page_id, page_name, config->>'name' AS visual_id,
       (v->>'$.vcObjects.title[0].properties.text.expr.Literal.Value')[2:-2] AS title,
       coalesce(v->>'visualType', 'Group') AS visual_type,
       coalesce((config->>'$.singleVisualGroup.isHidden') = 'true',
                (v->>'$.display.mode') = 'hidden', false) AS hidden,
       (v->>'visualType') IS NULL AS is_group,
       (box->>'x')::DOUBLE AS x, (box->>'y')::DOUBLE AS y, trunc((box->>'z')::DOUBLE)::INT AS z,
       (box->>'width')::DOUBLE AS width, (box->>'height')::DOUBLE AS height,
       trunc((config->>'$.layouts[0].position.tabOrder')::DOUBLE)::INT AS tab_order,
       list_contains(customs, visual_type) AS custom_visual,
       coalesce(len(v->'$.prototypeQuery.Select[*]'), 0)::INT AS object_count,
       object_count > 0 AS data_visual,
       coalesce((v->>'$.showAllRoles[0]') = 'Values', false) AS show_items_with_no_data,
       (v->>'$.vcObjects.general[0].properties.altText.expr.Literal.Value')[2:-2] AS alt_text,
       CASE if(visual_type = 'slicer',
               v->>'$.objects.data[0].properties.mode.expr.Literal.Value', '')
           WHEN '''Basic''' THEN 'List' WHEN '''Dropdown''' THEN 'Dropdown' ELSE 'N/A'
       END AS slicer_type
FROM (SELECT *, config->'singleVisual' AS v FROM fetched_containers
      WHERE is_newest AND config IS NOT NULL)
JOIN installed USING (report_id)
