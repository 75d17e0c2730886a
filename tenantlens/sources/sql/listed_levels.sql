SELECT model_id, unnest(hierarchy_list, max_depth := 2) FROM model_catalogs
