SELECT lakehouse_id, lakehouse_name, sql_endpoint
FROM lakehouse_details WHERE sql_endpoint IS NOT NULL
