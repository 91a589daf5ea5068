SELECT target_table, new_image[sink_row_key] AS row_key,
    count(DISTINCT (db_name, table_name, key_text)) AS source_count, count(DISTINCT db_name) AS db_count,
    count(*) AS write_count, arg_max(db_name, log_order) AS winner_db, arg_max(table_name, log_order) AS winner_table,
    arg_max(key_text, log_order) AS winner_key
FROM distinct_changes JOIN startup_routes ON table_name = source_table
WHERE op <> 'd' AND key_text IS NOT NULL AND row_key <> ''
GROUP BY ALL
HAVING source_count > 1
