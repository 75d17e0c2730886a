SELECT model_id, unnest(relationship_list, max_depth := 2) FROM model_catalogs
