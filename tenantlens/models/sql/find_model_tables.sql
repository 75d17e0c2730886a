SELECT model_id, table_id, table_name, is_hidden AS hidden, data_category, description
FROM model_tables WHERE table_name = 'Calendar' AND NOT is_hidden
