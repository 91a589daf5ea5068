SELECT id, op, db_name, log_before, log_after, t_name, ts FROM flat_changes WHERE op <> 'READ'
