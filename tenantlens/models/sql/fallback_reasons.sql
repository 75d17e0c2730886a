-- The texts are the meanings of the fallback codes that the engine reports.
SELECT *, CASE fallback_reason
    WHEN 0 THEN 'No reason for fallback'
    WHEN 1 THEN 'This table is not framed'
    WHEN 2 THEN 'This object is a view in the lakehouse'
    WHEN 3 THEN 'The table does not exist in the lakehouse'
    WHEN 4 THEN 'Transient error'
    WHEN 5 THEN 'Using OLS will result in fallback to DQ'
    WHEN 6 THEN 'Using RLS will result in fallback to DQ' END AS reason_detail
FROM (SELECT model_id, unnest(fallback_list, max_depth := 2) FROM model_catalogs)
