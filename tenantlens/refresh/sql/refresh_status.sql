SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM (SELECT refresh_id, first(model_id ORDER BY polled_at) AS model_id,
             first(refresh_type ORDER BY polled_at) AS refresh_type,
             first(started_at ORDER BY polled_at) AS started_at,
             any_value(p.refresh_status ORDER BY polled_at DESC) AS refresh_status,
             count(DISTINCT polled_at) AS poll_count,
             min(polled_at) FILTER (WHERE p.refresh_status IN ('Completed', 'Failed', 'Cancelled'))
                 AS finished_at
      FROM refresh_polls p GROUP BY refresh_id)
