SELECT record_no, op, db_name, table_name, file_no, pos, row_no FROM followed_changes WHERE place > [999100, 0, 0]
