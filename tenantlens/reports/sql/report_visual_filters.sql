SELECT * EXCLUDE (level) FROM all_filters WHERE level = 'visual'
