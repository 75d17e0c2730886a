SELECT resource_id AS workspace_id, a->>'id' AS account_id, a->>'name' AS account_name,
       coalesce((a->>'isEnabled') = 'true', false) AS enabled
FROM (SELECT resource_id, unnest(body->'$.value[*]') AS a
      FROM current_answers WHERE endpoint = 'storage_accounts')
