WITH hosted AS (
    SELECT capacity_id, workspace_id, model_id, resident_size_all_segments AS size
    FROM resident_model_size JOIN workspace_items ON item_id = model_id
    JOIN placed_workspaces USING (workspace_id))
SELECT capacity_id, sku, count(model_id) AS model_count,
       count(DISTINCT workspace_id) AS workspace_count,
       coalesce(sum(size), 0)::BIGINT AS resident_size,
       first(model_id ORDER BY size DESC, model_id) AS largest_model_id,
       max(size) AS largest_model_size
FROM capacities LEFT JOIN hosted USING (capacity_id) GROUP BY ALL
