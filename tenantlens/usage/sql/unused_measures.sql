WITH direct AS (
    SELECT model_id, object_name AS measure_name
    FROM report_field_uses WHERE object_type = 'Measure'),
reached AS (
    SELECT *, 0 AS depth FROM direct
    UNION SELECT model_id, depends_on, depth
    FROM measure_dependencies JOIN direct USING (model_id, measure_name))
SELECT model_id, measure_name,
       CASE WHEN min(depth) = 0 THEN 'direct' WHEN min(depth) > 0 THEN 'indirect'
            ELSE 'unused' END AS usage_kind,
       min(depth) AS distance
FROM listed_measures LEFT JOIN reached USING (model_id, measure_name)
WHERE measure_name IS NOT NULL GROUP BY ALL
