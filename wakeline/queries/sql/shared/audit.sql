flat_changes AS (
    SELECT record_no, log_order, db_name AS source_db, key_text || '_' || capture_ms AS id,
        MAP {'r': 'READ', 'c': 'CREATE', 'u': 'UPDATE', 'd': 'DELETE'}[op] AS op,
        IF(len(pieces) = 3, pieces[2], NULL) AS db_name, before_text AS log_before, after_text AS log_after,
        IF(len(pieces) = 3, pieces[3], NULL) AS t_name, capture_ms::VARCHAR AS ts
    FROM (SELECT *, string_split(rtrim(topic, '.'), '.') AS pieces FROM row_changes WHERE key_text IS NOT NULL)
),
audit_candidates AS (
    SELECT *, IF(regexp_full_match(ts, '[0-9]{1,13}'), DATE '1970-01-01' + (ts::BIGINT // 86400000)::INT, NULL)
        AS audit_day
    FROM (SELECT * FROM flat_changes WHERE op <> 'READ' UNION ALL BY NAME SELECT * FROM audit_store)
)
