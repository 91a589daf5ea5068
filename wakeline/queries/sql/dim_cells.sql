SELECT record_no, target_table, row_key, 'info' AS cell_family, qualifier, cell_value FROM written_cells
