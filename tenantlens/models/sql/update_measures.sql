WITH winners AS (
    SELECT * FROM resolved_requests
    WHERE job_name = 'update_measure' AND measure_expression IS NOT NULL
    QUALIFY turn = max(turn) OVER (PARTITION BY model_id, measure_name))
SELECT model_id, m.table_name, measure_name,
       coalesce(w.measure_expression, m.measure_expression) AS measure_expression, request_id
FROM listed_measures m LEFT JOIN winners w USING (model_id, measure_name)
