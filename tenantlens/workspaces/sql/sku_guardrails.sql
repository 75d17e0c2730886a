WITH page AS (
    SELECT regexp_split_to_array(
        regexp_extract(response_body, '(?is)<table.*?</table>'), '(?i)<tr[^>]*>')[2:] AS lines
    FROM service_responses WHERE endpoint = 'guardrails' AND http_status = 200
    ORDER BY fetched_at DESC, response_id DESC LIMIT 1),
grid AS (
    SELECT [[trim(regexp_replace(cell, '<[^>]*>', '', 'g'), E' \t\r\n')
             FOR cell IN regexp_split_to_array(line, '(?i)<t[dh]\b[^>]*>')[2:]]
            FOR line IN lines] AS texts
    FROM page),
cells AS (
    SELECT line[list_position(header, 'SKUs')] AS skus, unnest(header) AS limit_name,
           nullif(unnest(line), '') AS limit_text
    FROM (SELECT texts[1] AS header, unnest(texts[2:]) AS line FROM grid))
SELECT unnest(string_split(skus, '/')) AS sku, limit_name, limit_text,
       try_cast(replace(limit_text, ',', '') AS DOUBLE) AS limit_value
FROM cells WHERE limit_name != 'SKUs'
