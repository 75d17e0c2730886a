-- Every segment once, with its kind and the id of its owner.
SELECT DISTINCT * REPLACE (coalesce(used_size, 0) AS used_size),
       CASE table_id[:2] WHEN 'H$' THEN 'column_hierarchy' WHEN 'R$' THEN 'relationship'
                         WHEN 'U$' THEN 'user_hierarchy' ELSE 'data' END AS structure_kind,
       try_cast(regexp_extract(if(structure_kind = 'data', column_id, table_id),
                               '\(([0-9]{1,18})\)$', 1) AS BIGINT) AS owner_id
FROM column_segments
