SELECT resource_id AS gateway_id, (n - 1)::INT AS position, d->>'id' AS datasource_id,
       d->>'credentialType' AS credential_type
FROM (SELECT resource_id, unnest(body->'$.value[*]') AS d,
             generate_subscripts(body->'$.value[*]', 1) AS n
      FROM current_answers WHERE endpoint = 'gateway_datasources')
