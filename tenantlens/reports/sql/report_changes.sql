WITH steps AS (
    SELECT item_id AS report_id, fetched_at,
           lag(fetched_at) OVER (PARTITION BY item_id ORDER BY fetched_at) AS previous_fetched_at
    FROM decoded_fetches WHERE file_path = 'report.json' AND doc IS NOT NULL
    QUALIFY previous_fetched_at IS NOT NULL),
seen AS (
    SELECT report_id, fetched_at AS seen_at, page_id, config->>'name' AS visual_id,
           [box->>'config', box->>'filters'] AS texts,
           (box->>['x', 'y', 'z', 'width', 'height'])::DOUBLE[] AS geometry
    FROM fetched_containers WHERE page_id IS NOT NULL AND visual_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY report_id, fetched_at, page_id, visual_id ORDER BY page_pos, visual_pos) = 1),
earlier AS (SELECT * FROM steps JOIN seen USING (report_id) WHERE seen_at = previous_fetched_at),
later AS (SELECT * FROM steps JOIN seen USING (report_id) WHERE seen_at = fetched_at)
SELECT report_id, fetched_at, page_id, visual_id,
       CASE WHEN earlier.texts IS NULL THEN 'added' WHEN later.texts IS NULL THEN 'removed'
            WHEN earlier.texts IS DISTINCT FROM later.texts THEN 'edited'
            WHEN earlier.geometry IS DISTINCT FROM later.geometry THEN 'moved' END AS change_kind,
       previous_fetched_at
FROM earlier FULL JOIN later USING (report_id, fetched_at, previous_fetched_at, page_id, visual_id)
WHERE change_kind IS NOT NULL
