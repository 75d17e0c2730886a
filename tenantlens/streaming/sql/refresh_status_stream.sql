SELECT *, coalesce(refresh_status IN ('Completed', 'Failed', 'Cancelled'), false) AS is_finished
FROM (SELECT refresh_id, last(model_id ORDER BY polled_at) AS model_id,
             max(polled_at) AS last_polled_at,
             any_value(p.refresh_status ORDER BY polled_at DESC) AS refresh_status
      FROM refresh_polls p GROUP BY refresh_id)
