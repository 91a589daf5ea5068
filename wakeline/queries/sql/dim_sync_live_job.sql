WITH surviving AS (
    SELECT *, nullif(old_image[sink_row_key], '') AS old_key, nullif(new_image[sink_row_key], '') AS new_key
    FROM synced_changes
    JOIN live_routes ON table_name = source_table AND place >= valid_from AND place < valid_to
    LEFT JOIN dropped_targets USING (target_table)
    WHERE was_dropped IS NULL OR place >= reopened_at
),
erasures AS (
    SELECT target_table, old_key AS row_key, max(log_order) AS erased_at
    FROM surviving
    WHERE op = 'd' OR op = 'u' AND old_key IS DISTINCT FROM new_key
    GROUP BY ALL
)
SELECT target_table, row_key, coalesce(sink_family, 'info') AS cell_family, field.key AS qualifier,
    arg_max_null(field.value, log_order) AS cell_value
FROM (SELECT *, new_key AS row_key, unnest(map_entries(new_image)) AS field FROM surviving WHERE op <> 'd')
LEFT JOIN erasures USING (target_table, row_key)
WHERE row_key IS NOT NULL
    AND (erased_at IS NULL OR log_order > erased_at)
    AND (sink_columns IS NULL OR list_contains(string_split(sink_columns, ','), field.key))
GROUP BY ALL
