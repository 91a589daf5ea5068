SELECT target_table, row_key, coalesce(sink_family, 'info') AS cell_family, qualifier,
    arg_max(cell_value, log_order) AS cell_value
FROM written_cells
WHERE sink_columns IS NULL OR list_contains(string_split(sink_columns, ','), qualifier)
GROUP BY ALL
