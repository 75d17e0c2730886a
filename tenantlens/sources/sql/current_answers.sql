-- The latest successful answer about each resource, if it is readable.
SELECT endpoint, resource_id, body
FROM (SELECT *, CASE WHEN try(json_type(response_body)) = 'OBJECT' THEN response_body END AS body
      FROM service_responses
      WHERE http_status = 200 AND resource_id IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY endpoint, resource_id ORDER BY fetched_at DESC, response_id DESC) = 1)
WHERE body IS NOT NULL
