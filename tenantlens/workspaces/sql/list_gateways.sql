WITH answered AS (
    SELECT resource_id AS gateway_id, len(body->'$.value[*]')::INT AS datasource_count
    FROM current_answers WHERE endpoint = 'gateway_datasources'),
named AS (SELECT model_id, unnest(datasource_list, max_depth := 2) FROM model_catalogs)
SELECT gateway_id, datasource_count, count(DISTINCT model_id) AS model_count
FROM answered FULL JOIN named USING (gateway_id) WHERE gateway_id IS NOT NULL GROUP BY ALL
