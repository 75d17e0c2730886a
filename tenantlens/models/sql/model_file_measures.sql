WITH held AS (
    SELECT item_id, unnest(doc->'$.model.tables[*]') AS t
    FROM decoded_fetches WHERE file_path = 'model.bim' AND is_newest)
SELECT item_id AS model_id, table_name, m->>'name' AS measure_name,
       if(json_type(m, '$.expression') = 'ARRAY',
          array_to_string(m->>'$.expression[*]', chr(10)), m->>'expression') AS measure_expression
FROM (SELECT item_id, t->>'name' AS table_name, unnest(t->'$.measures[*]') AS m FROM held)
