startup_routes AS (
    SELECT *, 'dw:' || sink_table AS target_table, count(*) OVER (PARTITION BY source_table) AS candidates
    FROM route_config
    WHERE source_table IS NOT NULL AND sink_table IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source_table
        ORDER BY sink_table DESC, sink_row_key DESC NULLS LAST, sink_family DESC NULLS LAST,
            sink_columns DESC NULLS LAST
    )
),
routed_writes AS (
    SELECT *, nullif(new_image[sink_row_key], '') AS row_key
    FROM row_changes JOIN startup_routes ON table_name = source_table
    WHERE op <> 'd'
),
written_cells AS (
    SELECT record_no, log_order, target_table, row_key, sink_columns, sink_family, field.key AS qualifier,
        coalesce(field.value, 'null') AS cell_value
    FROM (SELECT *, unnest(map_entries(new_image)) AS field FROM routed_writes WHERE row_key IS NOT NULL)
),
config_steps AS (
    SELECT record_no, op, file_no, pos, row_no, place, is_set, list_append(log_order, is_set::BIGINT) AS step_order,
        fields['source_table'] AS source_table, fields['sink_table'] AS sink_table,
        fields['sink_columns'] AS sink_columns, fields['sink_family'] AS sink_family,
        fields['sink_row_key'] AS sink_row_key, 'dw:' || fields['sink_table'] AS target_table
    FROM (
        SELECT *, false AS is_set, old_image AS fields FROM config_changes WHERE op IN ('u', 'd')
        UNION ALL
        SELECT *, true, new_image FROM config_changes WHERE op <> 'd'
    )
),
live_routes AS (
    SELECT source_table, target_table, sink_columns, sink_family, sink_row_key, coalesce(place, [-1]) AS valid_from,
        lead(place, 1, [9223372036854775807]) OVER (
            PARTITION BY source_table ORDER BY step_order NULLS FIRST
        ) AS valid_to
    FROM (SELECT *, true AS is_set FROM startup_routes UNION ALL BY NAME SELECT * FROM config_steps)
    QUALIFY is_set AND target_table IS NOT NULL
),
dropped_targets AS (
    SELECT target_table, true AS was_dropped, min(place) FILTER (step_order > last_drop) AS reopened_at
    FROM (
        SELECT *, max(step_order) FILTER (NOT is_set) OVER (PARTITION BY target_table) AS last_drop FROM config_steps
    )
    WHERE last_drop IS NOT NULL
    GROUP BY target_table
)
