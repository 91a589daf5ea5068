SELECT key_text || '_' || capture_ms AS id, count(DISTINCT (db_name, table_name, op, place)) AS change_count,
    count(DISTINCT (db_name, table_name)) AS table_count, arg_max(record_no, log_order) AS kept_record_no
FROM row_changes
WHERE op <> 'r' AND key_text IS NOT NULL
GROUP BY ALL
HAVING change_count > 1
