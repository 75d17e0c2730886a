SELECT model_id, culture_name, synonym, count(DISTINCT [table_name, object_name]) AS object_count,
       first(table_name ORDER BY weight DESC, table_name, object_name) AS best_table_name,
       first(object_name ORDER BY weight DESC, table_name, object_name) AS best_object_name,
       max(weight) AS best_weight
FROM list_synonyms WHERE term_state IS DISTINCT FROM 'Deleted' AND table_name IS NOT NULL
GROUP BY ALL HAVING object_count > 1
