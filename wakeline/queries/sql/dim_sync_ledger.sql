SELECT (received_at AT TIME ZONE 'UTC')::DATE AS arrival_day, IF(kind = 'row_change', table_name, '') AS table_name,
    outcome, count(*) AS record_count, sum(IF(outcome = 'written', cardinality(new_image), 0))::BIGINT AS cell_count
FROM (
    SELECT *,
        CASE
            WHEN kind <> 'row_change' THEN kind
            WHEN NOT regexp_full_match(db_name, 'shop(_[0-9]+)?') THEN 'filtered'
            WHEN source_table IS NULL THEN 'unrouted'
            WHEN op = 'd' THEN 'delete_ignored'
            WHEN new_image[sink_row_key] <> '' THEN 'written'
            ELSE 'keyless'
        END AS outcome
    FROM parsed_records LEFT JOIN startup_routes ON table_name = source_table
)
GROUP BY ALL
