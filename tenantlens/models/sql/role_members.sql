SELECT model_id, role_name, unnest(if(len(member_list) > 0, member_list, [NULL])) AS member_name,
       coalesce(len(member_list), 0)::INT AS member_count
FROM (SELECT model_id, unnest(role_list, max_depth := 2) FROM model_catalogs)
