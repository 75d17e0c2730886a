WITH listed AS (
    SELECT DISTINCT lakehouse_id, table_name FROM lakehouse_tables WHERE table_name IS NOT NULL),
fed AS (
    SELECT listed.*, model_id, line.table_name AS fed_name
    FROM listed JOIN direct_lake_lineage line USING (lakehouse_id)
    WHERE status = 'ok' AND lower(source_table) = lower(listed.table_name)),
readers AS (
    SELECT lakehouse_id, fed.table_name, model_id, measure_name AS depends_on
    FROM fed JOIN listed_measures USING (model_id)
    WHERE measure_name IS NOT NULL
      AND contains(measure_expression, '''' || replace(fed_name, '''', '''''') || '''[')),
affected (lakehouse_id, table_name, model_id, object_name) AS (
    SELECT * FROM readers
    UNION
    SELECT lakehouse_id, table_name, model_id, measure_name
    FROM readers JOIN measure_dependencies USING (model_id, depends_on)),
dependants AS (
    SELECT lakehouse_id, table_name, 'model' AS kind, [model_id] AS id FROM fed
    UNION
    SELECT lakehouse_id, table_name, 'measure', [model_id, object_name] FROM affected
    UNION
    SELECT lakehouse_id, fed.table_name, 'report', [report_id]
    FROM fed JOIN report_field_uses uses USING (model_id)
    WHERE object_type IN ('Column', 'Hierarchy') AND uses.table_name = fed_name
    UNION
    SELECT lakehouse_id, affected.table_name, 'report', [report_id]
    FROM affected JOIN report_field_uses USING (model_id, object_name)
    WHERE object_type = 'Measure')
SELECT lakehouse_id, table_name, count(*) FILTER (WHERE kind = 'model') AS model_count,
       count(*) FILTER (WHERE kind = 'measure') AS measure_count,
       count(*) FILTER (WHERE kind = 'report') AS report_count
FROM listed LEFT JOIN dependants USING (lakehouse_id, table_name) GROUP BY ALL
