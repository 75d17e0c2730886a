WITH asked AS (
    SELECT *, EXISTS (SELECT 1 FROM model_tables t
                      WHERE t.model_id = r.model_id AND t.table_name = r.table_name) AS has_table
    FROM resolved_requests r WHERE job_name = 'create_measure')
SELECT request_id, model_id, table_name, measure_name, CASE
    WHEN model_id IS NULL THEN 'missing_model'
    WHEN measure_name IS NULL OR measure_expression IS NULL THEN 'invalid'
    WHEN EXISTS (SELECT 1 FROM listed_measures m
                 WHERE m.model_id = a.model_id AND m.measure_name = a.measure_name)
      OR EXISTS (SELECT 1 FROM asked e
                 WHERE e.model_id = a.model_id AND e.measure_name = a.measure_name
                   AND e.turn < a.turn AND e.has_table AND e.measure_expression IS NOT NULL)
        THEN 'exists'
    WHEN NOT has_table THEN 'missing_table' ELSE 'created' END AS status
FROM asked a
