SELECT * EXCLUDE (level, visual_id, visual_title) FROM all_filters WHERE level = 'page'
