SELECT file_path,
    CASE
        WHEN modified_ms IS NULL THEN 'gone'
        WHEN cursor_ms IS NULL THEN 'new'
        WHEN modified_ms > cursor_ms THEN 'changed'
        ELSE 'unchanged'
    END AS status,
    cursor_ms AS old_cursor,
    IF(status IN ('new', 'changed'), modified_ms, cursor_ms) AS new_cursor,
    IF(status IN ('new', 'changed'), len(regexp_extract_all(file_text, '[^ \t\r\n][^\r\n]*')), 0) AS lines_read
FROM log_files FULL JOIN file_cursors USING (file_path)
