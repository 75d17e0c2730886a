WITH read AS (
    SELECT *, (page->>'width')::DOUBLE AS w, (page->>'height')::DOUBLE AS h,
           (page->>'displayOption')::DOUBLE AS option,
           [[area->>'$.color.solid.color.expr.Literal.Value',
             area->>'$.color.solid.color.expr.ThemeDataColor.ColorId',
             area->>'$.image.image.url.expr.ResourcePackageItem.ItemName']
            FOR area IN [config->'$.objects.background[0].properties',
                         config->'$.objects.outspace[0].properties']] AS paints,
           [CASE WHEN p[1] IS NOT NULL THEN 'Custom Color'
                 WHEN p[2] IS NOT NULL THEN 'Standard Color'
                 WHEN p[3] IS NOT NULL THEN 'Image' END FOR p IN paints] AS kinds,
           config->>'$.objects.displayArea[0].properties.verticalAlignment.expr.Literal.Value'
               AS alignment
    FROM fetched_pages WHERE is_newest)
SELECT report_id, page_id, page_name,
       coalesce((config->>'visibility')::DOUBLE = 1, false) AS hidden,
       trunc(w)::INT AS page_width, trunc(h)::INT AS page_height,
       trunc(option)::INT AS display_option,
       CASE WHEN w = 320 AND h = 240 AND option = 3 THEN 'Tooltip'
            WHEN w = 816 AND h = 1056 THEN 'Letter'
            WHEN w = 960 AND h = 720 THEN '4:3'
            WHEN w = 1280 AND h = 720 THEN '16:9' ELSE 'Custom' END AS page_type,
       list_any_value(paints[1]) AS background, kinds[1] AS background_type,
       list_any_value(paints[2]) AS wallpaper, kinds[2] AS wallpaper_type,
       coalesce(alignment[2:-2], 'Top') AS vertical_alignment,
       len(page->'$.visualContainers[*]')::INT AS visual_count,
       coalesce(json_array_length(filters), 0)::INT AS page_filter_count
FROM read
