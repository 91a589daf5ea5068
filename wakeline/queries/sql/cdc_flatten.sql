SELECT record_no, id, op, db_name, t_name, log_before, log_after, ts FROM flat_changes
