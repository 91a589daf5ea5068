SELECT record_no, op, db_name, table_name, key_text, file_no, pos, row_no, commit_ms, capture_ms,
    before_text, after_text
FROM row_changes
