WITH stored AS (
    SELECT model_id, count(*) AS segments, sum(coalesce(records_count, 0)) AS records
    FROM owned_segments WHERE structure_kind = 'data' GROUP BY model_id, table_id, column_id),
figures (model_id, limit_name, figure) AS (
    SELECT model_id, 'Row groups per table', max(segments)::DOUBLE FROM stored GROUP BY model_id
    UNION ALL
    SELECT model_id, 'Rows per table (millions)', max(records) / 1e6 FROM stored GROUP BY model_id
    UNION ALL
    SELECT model_id, 'Max memory (GB)', resident_size_all_segments / 2 ^ 30
    FROM resident_model_size)
SELECT model_id, sku, limit_name, limit_value, coalesce(figure, 0) AS observed,
       coalesce(observed > limit_value, false) AS exceeded
FROM (SELECT DISTINCT model_id FROM direct_lake_tables)
JOIN workspace_items ON item_id = model_id
JOIN workspace_guardrails USING (workspace_id)
LEFT JOIN figures USING (model_id, limit_name)
WHERE limit_name IN ('Row groups per table', 'Rows per table (millions)', 'Max memory (GB)')
