WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM listed_relationships WHERE is_active AND to_table IS NOT NULL),
walks (model_id, visited) AS (
    SELECT DISTINCT model_id, [from_table] FROM links
    UNION ALL
    SELECT model_id, list_append(visited, to_table) FROM walks JOIN links USING (model_id)
    WHERE from_table = visited[-1] AND NOT list_contains(visited, to_table))
SELECT model_id, visited[1] AS from_table, visited[-1] AS to_table,
       (len(visited) - 1)::INT AS hops, count(*) AS route_count
FROM walks WHERE hops > 0 GROUP BY model_id, from_table, to_table, hops
QUALIFY hops = min(hops) OVER (PARTITION BY model_id, from_table, to_table)
