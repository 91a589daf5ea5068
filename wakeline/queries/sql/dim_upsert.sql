SELECT target_table, row_key, cell_family, qualifier, IF(cell_value IS NULL, 'insert', 'update') AS merge_action,
    cell_value AS old_value, new_value
FROM (
    SELECT target_table, row_key, 'info' AS cell_family, qualifier, arg_max(cell_value, log_order) AS new_value
    FROM written_cells
    GROUP BY ALL
)
LEFT JOIN dim_store USING (target_table, row_key, cell_family, qualifier)
WHERE cell_value IS DISTINCT FROM new_value
