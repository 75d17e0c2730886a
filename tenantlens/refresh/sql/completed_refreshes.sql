-- The exact durations and model sizes that the estimating jobs start from.
WITH completions AS (
    SELECT refresh_id, min(polled_at) AS completed_at
    FROM refresh_polls WHERE refresh_status = 'Completed' GROUP BY ALL),
sizes AS (SELECT model_id, sum(used_size)::BIGINT AS size FROM owned_segments GROUP BY ALL)
SELECT refresh_id, model_id, refresh_type, greatest(size, 0) AS model_size,
       (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS seconds,
       (started_at AT TIME ZONE 'UTC')::DATE AS start_day
FROM refresh_status JOIN completions USING (refresh_id) LEFT JOIN sizes USING (model_id)
