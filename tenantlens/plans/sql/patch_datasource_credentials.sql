WITH sources AS (
    SELECT model_id, datasource_list, datasource_list[1].gateway_id AS gateway_id,
           datasource_list[1].datasource_id AS datasource_id
    FROM model_catalogs)
SELECT model_id, gateway_id, datasource_id,
       CASE WHEN coalesce(len(datasource_list), 0) = 0 THEN 'no_datasource'
            WHEN resource_id IS NULL THEN 'no_gateway'
            WHEN position IS NULL THEN 'not_listed' ELSE 'ok' END AS status,
       credential_type,
       CASE WHEN status = 'ok' THEN if(credential_type = 'OAuth2', 'True', 'False')
       END AS use_caller_identity,
       CASE WHEN status = 'ok' THEN to_json({credentialDetails: {
           credentialType: credential_type, encryptedConnection: 'Encrypted',
           encryptionAlgorithm: 'None', privacyLevel: 'Organizational',
           useCallerAADIdentity: use_caller_identity}})::VARCHAR END AS request_body
FROM sources
LEFT JOIN current_answers ON resource_id = gateway_id AND endpoint = 'gateway_datasources'
LEFT JOIN list_gateway_datasources USING (gateway_id, datasource_id)
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY position) = 1
