SELECT record_no, op, file_no, pos, row_no, IF(op = 'd', before_text, after_text) AS image_text FROM config_changes
