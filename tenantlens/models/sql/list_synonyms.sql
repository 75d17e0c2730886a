WITH cultures AS (
    SELECT model_id, n, try(c.linguistic_json::JSON) AS doc
    FROM (SELECT model_id, unnest(culture_list) AS c, generate_subscripts(culture_list, 1) AS n
          FROM model_catalogs)),
entities AS (
    SELECT model_id, n, doc->>'Language' AS culture_name,
           unnest(json_keys(doc, '$.Entities')) AS entity_key, unnest(doc->'$.Entities.*') AS e
    FROM cultures),
mentions AS (
    SELECT * EXCLUDE (e), e->>'$.Definition.Binding.ConceptualEntity' AS table_name,
           e->>'$.Definition.Binding.ConceptualProperty' AS property,
           lower(unnest(flatten(json_keys(e, '$.Terms[*]')))) AS synonym,
           unnest(e->'$.Terms[*].*') AS said, generate_subscripts(e->'$.Terms[*].*', 1) AS place
    FROM entities),
merged AS (
    SELECT * EXCLUDE (said, place),
           flatten(list(list_zip(json_keys(said), said->>'$.*') ORDER BY place)) AS stated
    FROM mentions GROUP BY ALL),
objects AS (
    SELECT model_id, table_name, measure_name AS property, 1 AS kind FROM listed_measures
    UNION SELECT model_id, table_name, explicit_name, 2 FROM list_model_objects
    UNION SELECT model_id, table_name, hierarchy_name, 3 FROM listed_levels)
SELECT model_id, culture_name, entity_key, table_name,
       coalesce(property, table_name) AS object_name,
       if(property IS NULL, 'Table', ['Measure', 'Column', 'Hierarchy'][kind]) AS object_type,
       synonym,
       [p[2] FOR p IN stated IF p[1] = 'Type'][-1] AS term_type,
       [p[2] FOR p IN stated IF p[1] = 'State'][-1] AS term_state,
       coalesce([p[2] FOR p IN stated IF p[1] = 'Weight'][-1], '0')::DECIMAL(18, 2) AS weight,
       try_cast([p[2] FOR p IN stated IF p[1] = 'LastModified'][-1] AS TIMESTAMPTZ) AS last_modified
FROM merged
LEFT JOIN (SELECT model_id, table_name, property, min(kind) AS kind FROM objects GROUP BY ALL)
USING (model_id, table_name, property)
