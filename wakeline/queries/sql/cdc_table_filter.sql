SELECT record_no, op, db_name, table_name, key_text FROM followed_changes
