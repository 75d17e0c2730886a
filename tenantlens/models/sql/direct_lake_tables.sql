SELECT model_id, table_name, source_query AS source_table
FROM listed_partitions WHERE storage_mode = 'DirectLake'
