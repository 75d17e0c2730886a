SELECT DISTINCT report_id, object_type, table_name, object_name, model_id,
       if(EXISTS (SELECT 1 FROM model_tables t
                  WHERE t.model_id = u.model_id AND t.table_name = u.table_name),
          'missing_object', 'missing_table') AS problem
FROM report_field_uses u
SEMI JOIN model_catalogs USING (model_id)
ANTI JOIN available_fields USING (model_id, object_type, table_name, object_name)
