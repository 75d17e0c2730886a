WITH asked AS (
    SELECT DISTINCT workspace_id, model_name, model_id FROM resolved_requests
    WHERE model_name IS NOT NULL),
written (listing, model_id) AS (
    SELECT 'list_synonyms', model_id FROM list_synonyms
    UNION ALL SELECT 'fallback_reasons', model_id FROM fallback_reasons
    UNION ALL SELECT 'direct_lake_check', model_id FROM direct_lake_check
    UNION ALL SELECT 'direct_lake_tables', model_id FROM direct_lake_tables
    UNION ALL SELECT 'hottest_columns', model_id FROM hottest_columns
    UNION ALL SELECT 'refresh_status', model_id FROM refresh_status
    UNION ALL SELECT 'partition_listing', model_id FROM partition_listing
    UNION ALL SELECT 'measure_listing', model_id FROM measure_listing
    UNION ALL SELECT 'role_members', model_id FROM role_members
    UNION ALL SELECT 'row_level_security', model_id FROM row_level_security
    UNION ALL SELECT 'properties', model_id FROM named_model_properties),
wanted AS (
    SELECT *, unnest(['list_synonyms', 'fallback_reasons', 'direct_lake_check',
                      'direct_lake_tables', 'hottest_columns', 'refresh_status',
                      'partition_listing', 'measure_listing', 'role_members',
                      'row_level_security', 'properties']) AS listing
    FROM asked WHERE model_id IS NOT NULL)
SELECT workspace_id, model_name, listing, model_id, count(written.model_id) AS row_count
FROM wanted LEFT JOIN written USING (listing, model_id) GROUP BY ALL
UNION ALL
SELECT workspace_id, model_name, NULL, NULL, NULL FROM asked WHERE model_id IS NULL
