SELECT * EXCLUDE (level, page_id, page_name, visual_id, visual_title)
FROM all_filters WHERE level = 'report'
