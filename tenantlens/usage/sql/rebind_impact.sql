WITH needs AS (
    SELECT DISTINCT report_id, object_type, table_name, object_name FROM report_field_uses),
counted AS (
    SELECT request_id, count(needs.object_name) AS field_count,
           field_count - count(has.object_name) AS missing_count
    FROM rebind_reports
    JOIN report_documents USING (report_id)
    LEFT JOIN needs USING (report_id)
    LEFT JOIN available_fields has USING (model_id, object_type, table_name, object_name)
    WHERE doc IS NOT NULL GROUP BY request_id)
SELECT request_id, report_id, model_id, field_count, missing_count, missing_count = 0 AS is_safe
FROM rebind_reports LEFT JOIN counted USING (request_id) WHERE status = 'ok'
