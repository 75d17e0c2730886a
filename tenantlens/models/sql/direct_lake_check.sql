WITH models AS (
    SELECT model_id,
           model_id IN (SELECT model_id FROM direct_lake_tables) AS is_direct_lake,
           string_split([e.expression_text FOR e IN expression_list
                         IF e.expression_name = 'DatabaseQuery'][1], '"') AS pieces
    FROM model_catalogs)
SELECT model_id, is_direct_lake,
       CASE WHEN is_direct_lake AND len(pieces) > 2 THEN pieces[2] END AS sql_endpoint,
       CASE WHEN is_direct_lake AND len(pieces) > 4 THEN pieces[4] END AS sql_endpoint_id
FROM models
