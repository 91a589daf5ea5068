SELECT partition_no, msg_offset, reason, field_name, line_text FROM window_lines WHERE reason IS NOT NULL
