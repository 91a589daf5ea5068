SELECT record_no, table_name,
    live.target_table AS live_target, nullif(image[live.sink_row_key], '') AS live_row_key,
    startup.target_table AS startup_target, nullif(image[startup.sink_row_key], '') AS startup_row_key,
    live_target IS DISTINCT FROM startup_target OR live_row_key IS DISTINCT FROM startup_row_key AS differs
FROM row_changes
LEFT JOIN live_routes AS live ON table_name = live.source_table AND place >= valid_from AND place < valid_to
LEFT JOIN startup_routes AS startup ON table_name = startup.source_table
WHERE coalesce(live.target_table, startup.target_table) IS NOT NULL
