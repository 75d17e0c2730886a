WITH awaited AS (
    SELECT model_id, refresh_id, list(refresh_status) AS statuses
    FROM refresh_polls GROUP BY model_id, refresh_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY model_id ORDER BY max(started_at) DESC, refresh_id DESC))
SELECT model_id, table_name, column_name, temperature, refresh_id,
       CASE WHEN list_contains(statuses, 'Completed') THEN 'rewarmed'
            WHEN list_has_any(statuses, ['Failed', 'Cancelled']) THEN 'failed'
            ELSE 'waiting' END AS outcome
FROM warm_resident_columns LEFT JOIN awaited USING (model_id)
