WITH surviving_fields AS (
    SELECT target_table, new_image[sink_row_key] AS row_key, log_order, unnest(map_entries(new_image)) AS field
    FROM synced_changes
    JOIN startup_routes ON table_name = source_table
    LEFT JOIN dropped_targets USING (target_table)
    WHERE op <> 'd' AND row_key <> '' AND (was_dropped IS NULL OR place >= reopened_at)
)
SELECT target_table, row_key, cell_family, qualifier, cell_value
FROM (
    SELECT target_table, row_key, cell_family, qualifier, cell_value, NULL AS log_order
    FROM dim_store ANTI JOIN dropped_targets USING (target_table)
    UNION ALL
    SELECT target_table, row_key, 'info', field.key, coalesce(field.value, 'null'), log_order FROM surviving_fields
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY target_table, row_key, cell_family, qualifier ORDER BY log_order DESC NULLS LAST
)
