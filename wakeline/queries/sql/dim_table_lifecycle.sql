SELECT row_number() OVER (ORDER BY step_order) AS action_no, record_no, file_no, pos, row_no,
    IF(is_set, 'create', 'drop') AS table_action, target_table,
    IF(
        NOT is_set AND row_number() OVER (PARTITION BY target_table, is_set ORDER BY step_order) = 1,
        coalesce(cell_count, 0),
        0
    ) AS cells_lost
FROM config_steps
LEFT JOIN (SELECT target_table, count(*) AS cell_count FROM dim_store GROUP BY ALL) USING (target_table)
WHERE target_table IS NOT NULL
