SELECT min(record_no) AS record_no, count(*) AS deliveries, db_name, table_name, file_no, pos, commit_ms,
    TRY_CAST(doc ->> '$.historyRecord' AS JSON) ->> '$.ddl' AS ddl
FROM parsed_records
WHERE kind = 'schema_change'
GROUP BY envelope, db_name, table_name, file_no, pos, commit_ms, ddl
