SELECT record_no, db_name, table_name, key_text, op, file_no, pos, row_no, capture_ms, deliveries
FROM distinct_changes
