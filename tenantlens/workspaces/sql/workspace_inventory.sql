SELECT workspace_id, item_type, workspace_name, count(item_id) AS item_count,
       count(DISTINCT display_name) AS name_count,
       count(DISTINCT display_name) FILTER (WHERE holders > 1) AS ambiguous_name_count
FROM (SELECT *, count(*) OVER (PARTITION BY workspace_id, item_type, display_name) AS holders
      FROM workspace_items)
FULL JOIN workspaces USING (workspace_id) GROUP BY ALL
