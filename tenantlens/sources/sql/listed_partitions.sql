SELECT model_id, unnest(partition_list, max_depth := 2) FROM model_catalogs
