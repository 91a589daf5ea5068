SELECT source_table, sink_table, sink_columns, sink_family, sink_row_key, candidates FROM startup_routes
