SELECT model_id, unnest(measure_list, max_depth := 2) FROM model_catalogs
