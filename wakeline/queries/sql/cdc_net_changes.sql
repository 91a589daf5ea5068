SELECT commit_day, db_name, table_name, key_text,
    CASE WHEN first_op = 'c' THEN 'insert' WHEN last_op = 'd' THEN 'delete' ELSE 'update' END AS net_op,
    old_text, new_text, edit_count
FROM (
    SELECT commit_day, db_name, table_name, key_text, count(*) AS edit_count,
        arg_min(op, log_order) AS first_op, arg_min_null(IF(op = 'c', NULL, before_text), log_order) AS old_text,
        arg_max(op, log_order) AS last_op, arg_max_null(IF(op = 'd', NULL, after_text), log_order) AS new_text
    FROM edits
    WHERE key_text IS NOT NULL
    GROUP BY ALL
)
WHERE NOT (first_op = 'c' AND last_op = 'd') AND (net_op <> 'update' OR old_text IS DISTINCT FROM new_text)
