WITH runs AS (
    SELECT model_id, started_at, coalesce(r.refresh_status, '') AS status,
           max(started_at) FILTER (WHERE status = 'Completed') OVER (PARTITION BY model_id)
               AS success
    FROM refresh_status r)
SELECT model_id, count(*) AS refresh_count,
       count(*) FILTER (WHERE status = 'Completed') AS completed_count,
       count(*) FILTER (WHERE status = 'Failed') AS failed_count,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled_count,
       count(*) FILTER (WHERE status NOT IN ('Completed', 'Failed', 'Cancelled')) AS open_count,
       max(success) AS last_success_at,
       count(*) FILTER (WHERE status = 'Failed' AND coalesce(started_at > success, true))
           AS failures_since_success
FROM runs GROUP BY model_id
