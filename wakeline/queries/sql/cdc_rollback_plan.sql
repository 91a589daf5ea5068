SELECT db_name, table_name, key_text,
    CASE WHEN first_op = 'c' THEN 'delete' WHEN last_op = 'd' THEN 'insert' ELSE 'update' END AS undo_op,
    restore_text, expected_text, edit_count
FROM (
    SELECT db_name, table_name, key_text, count(*) AS edit_count,
        arg_min(op, log_order) AS first_op, arg_min_null(IF(op = 'c', NULL, before_text), log_order) AS restore_text,
        arg_max(op, log_order) AS last_op, arg_max_null(IF(op = 'd', NULL, after_text), log_order) AS expected_text
    FROM edits
    WHERE key_text IS NOT NULL AND place > [1000300, 0, 0]
    GROUP BY ALL
)
WHERE NOT (first_op = 'c' AND last_op = 'd') AND (undo_op <> 'update' OR restore_text IS DISTINCT FROM expected_text)
