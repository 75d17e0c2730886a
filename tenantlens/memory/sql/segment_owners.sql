SELECT model_id, table_id, column_id, structure_kind, owner_id,
       regexp_extract_all(table_id, '\(([^)]*)\)', 1)[1] AS first_paren,
       count(*) AS segment_count, sum(used_size)::BIGINT AS used_size
FROM owned_segments GROUP BY ALL
