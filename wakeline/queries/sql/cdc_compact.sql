SELECT record_no, db_name, table_name, key_text, op, file_no, pos, row_no, count(*) OVER same_row - 1 AS replaced_count
FROM row_changes
WINDOW same_row AS (PARTITION BY db_name, table_name, key_text, IF(key_text IS NULL, record_no, NULL))
QUALIFY log_order = max(log_order) OVER same_row
