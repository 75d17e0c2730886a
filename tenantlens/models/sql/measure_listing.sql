SELECT model_id, display_name AS model_name, table_name, measure_name,
       measure_name || ' : ' || measure_expression AS listing_line,
       replace(replace(measure_expression, chr(10), '<br>'), chr(9), '&emsp;') AS expression_html
FROM listed_measures LEFT JOIN workspace_items ON item_id = model_id
