SELECT item_id AS model_id, name, doc->>path AS value
FROM (SELECT item_id, doc,
             unnest(['Model.DefaultMode', 'Model.DirectLakeBehavior', 'CompatibilityLevel']) AS name,
             unnest(['$.model.defaultMode', '$.model.directLakeBehavior', '$.compatibilityLevel'])
                 AS path
      FROM decoded_fetches WHERE file_path = 'model.bim' AND is_newest)
WHERE json_type(doc, path) NOT IN ('OBJECT', 'ARRAY', 'NULL')
