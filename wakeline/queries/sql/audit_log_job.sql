SELECT id, op, db_name, log_before, log_after, t_name, ts, audit_day
FROM audit_candidates
WHERE source_db IS NULL OR source_db = 'shop'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_order DESC NULLS LAST) = 1
