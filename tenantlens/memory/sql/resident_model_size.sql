SELECT model_id, count(column_id) AS resident_columns,
       sum(coalesce(dictionary_size, 0) + coalesce(hierarchy_size, 0)
           + coalesce(first_segment_size, 0))::BIGINT AS resident_size,
       coalesce(sum(total_size), 0)::BIGINT AS resident_size_all_segments
FROM (SELECT DISTINCT model_id FROM model_tables)
LEFT JOIN (SELECT * FROM column_sizes WHERE is_resident) USING (model_id)
GROUP BY ALL
