SELECT request_id, coalesce(load_mode, 'Overwrite') AS effective_mode,
       regexp_extract(coalesce(source_path, ''), '[^./][^/]*?(\.[^./]*)$', 1) AS extension,
       CASE WHEN effective_mode NOT IN ('Overwrite', 'Append') THEN 'invalid_mode'
            WHEN extension NOT IN ('.csv', '.parquet') THEN 'invalid_extension'
            WHEN lakehouse_id IS NULL OR table_name IS NULL THEN 'missing_target'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN if(extension = '.csv', 'Csv', 'Parquet') END AS file_format,
       CASE WHEN status = 'ok' THEN json_object(
           'relativePath', source_path, 'pathType', 'File', 'mode', effective_mode,
           'formatOptions', json(if(extension = '.csv',
               '{"format": "Csv", "header": "true", "delimiter": ","}',
               '{"format": "Parquet", "header": "true"}')))::VARCHAR END AS request_body
FROM resolved_requests WHERE job_name = 'load_table'
