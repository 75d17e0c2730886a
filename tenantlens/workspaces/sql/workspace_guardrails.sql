SELECT workspace_id, workspace_name, sku, limit_name, limit_text, limit_value
FROM placed_workspaces JOIN sku_guardrails USING (sku)
