WITH RECURSIVE cites AS (
    SELECT DISTINCT model_id, a.measure_name AS citing, b.measure_name AS cited
    FROM listed_measures a JOIN listed_measures b USING (model_id)
    WHERE a.measure_name IS NOT NULL AND NOT regexp_matches(b.measure_name, '[\[\]]')
      AND contains(a.measure_expression, '[' || b.measure_name || ']')),
-- One row per measure and depth, holding what is first reached there and all seen so far.
waves (model_id, measure_name, depth, frontier, seen) AS (
    SELECT model_id, citing, 1, list(cited), list(cited) FROM cites GROUP BY ALL
    UNION ALL
    SELECT model_id, measure_name, depth + 1, list(DISTINCT cited), seen || list(DISTINCT cited)
    FROM (SELECT *, unnest(frontier) AS citing FROM waves) JOIN cites USING (model_id, citing)
    WHERE NOT list_contains(seen, cited) GROUP BY model_id, measure_name, depth, seen)
SELECT model_id, measure_name, unnest(frontier) AS depends_on, depth FROM waves
