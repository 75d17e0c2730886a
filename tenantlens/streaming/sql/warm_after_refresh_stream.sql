SELECT refresh_id, model_id, table_name, count(*) AS column_count,
       'EVALUATE TOPN(1,SUMMARIZECOLUMNS('
           || string_agg(dax_object_name, ',' ORDER BY column_name) || '))' AS query_text
FROM (SELECT DISTINCT refresh_id, model_id FROM refresh_polls WHERE refresh_status = 'Completed')
JOIN warm_resident_columns USING (model_id) GROUP BY ALL
