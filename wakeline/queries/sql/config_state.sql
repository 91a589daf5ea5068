SELECT source_table, sink_table, sink_columns, sink_family, sink_row_key, op, file_no, pos, row_no
FROM config_steps
WHERE source_table IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY step_order DESC) = 1 AND is_set
