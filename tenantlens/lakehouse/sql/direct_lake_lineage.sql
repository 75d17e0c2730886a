WITH located AS (
    SELECT *, (SELECT min(lakehouse_id) FROM lakehouse_details d
               WHERE lower(d.sql_endpoint_id) = lower(c.sql_endpoint_id)) AS lakehouse_id
    FROM direct_lake_tables JOIN direct_lake_check c USING (model_id)),
matched AS (
    SELECT *, (SELECT list(table_location) FROM lakehouse_tables t
               WHERE t.lakehouse_id = l.lakehouse_id
                 AND lower(t.table_name) = lower(source_table)) AS locations
    FROM located l)
SELECT model_id, table_name, source_table, lakehouse_id, CASE
    WHEN sql_endpoint_id IS NULL THEN 'no_endpoint'
    WHEN lakehouse_id IS NULL THEN 'no_lakehouse'
    WHEN lakehouse_id NOT IN (SELECT resource_id FROM current_answers
                              WHERE endpoint = 'lakehouse_tables') THEN 'no_listing'
    WHEN locations IS NULL THEN 'missing_table' ELSE 'ok' END AS status,
    list_min(locations) AS table_location
FROM matched
