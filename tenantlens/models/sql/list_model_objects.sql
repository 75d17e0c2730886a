SELECT c.*, table_name FROM model_columns c JOIN model_tables USING (model_id, table_id)
