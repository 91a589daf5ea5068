SELECT db_name, table_name, commit_ms AS silent_from_ms,
    lead(commit_ms) OVER (PARTITION BY db_name, table_name ORDER BY commit_ms) AS silent_to_ms
FROM edits
QUALIFY coalesce(silent_to_ms, max(commit_ms) OVER ()) - silent_from_ms > 1800000
