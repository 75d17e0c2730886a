WITH wanted AS (
    SELECT request_id, model_id, coalesce(refresh_type, 'automatic') AS effective_type,
           coalesce(len(refresh_objects), 0) = 0 AS whole,
           unnest(if(whole, [NULL], refresh_objects)) AS o
    FROM resolved_requests WHERE job_name = 'refresh'),
covered AS (
    SELECT request_id, w.model_id, effective_type,
           bool_or(NOT whole AND p.table_name IS NULL) AS missed,
           count(DISTINCT p.table_name) AS tables,
           count(DISTINCT [p.table_name, p.partition_name])
               FILTER (WHERE p.table_name IS NOT NULL) AS partitions
    FROM wanted w LEFT JOIN listed_partitions p
      ON p.model_id = w.model_id AND p.table_name IS NOT NULL AND p.partition_name IS NOT NULL
     AND (whole OR p.table_name = o.table_name
               AND p.partition_name = coalesce(o.partition_name, p.partition_name))
    GROUP BY ALL)
SELECT request_id, model_id, effective_type,
       CASE WHEN effective_type NOT IN ('full', 'automatic', 'dataOnly', 'calculate',
                                        'clearValues', 'defragment') THEN 'invalid_type'
            WHEN model_id IS NULL THEN 'missing_model'
            WHEN missed THEN 'unknown_object' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN tables END AS table_count,
       CASE WHEN status = 'ok' THEN partitions END AS partition_count
FROM covered
