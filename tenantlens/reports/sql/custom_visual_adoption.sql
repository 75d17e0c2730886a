WITH installs AS (
    SELECT DISTINCT report_id, workspace_id, custom_visual_name,
           (SELECT count(*) FROM report_visuals v
            WHERE v.report_id = c.report_id AND NOT is_group
              AND visual_type = custom_visual_name) AS uses
    FROM report_custom_visuals c JOIN report_documents USING (report_id)
    WHERE custom_visual_name IS NOT NULL)
SELECT custom_visual_name, count(*) AS report_count,
       count(DISTINCT workspace_id) AS workspace_count, sum(uses)::BIGINT AS visual_count,
       count(*) FILTER (WHERE uses = 0) AS unused_report_count
FROM installs GROUP BY ALL
