SELECT * EXCLUDE (source_query),
       replace(replace(source_query, chr(10), '<br>'), chr(9), '&emsp;') AS query_html
FROM listed_partitions
