SELECT record_no, db_name, table_name, target_table, row_key,
    IF(row_key IS NULL, 0, cardinality(new_image))::BIGINT AS cell_count
FROM routed_writes
