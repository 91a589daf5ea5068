SELECT record_no, target_table, sink_row_key AS key_field, row_key, key_text FROM routed_writes
