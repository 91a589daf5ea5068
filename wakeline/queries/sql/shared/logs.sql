file_cursors AS (
    SELECT file_path, TRY_CAST(regexp_extract(cursor_text, '^([0-9]{1,18})([\r\n]|$)', 1) AS BIGINT) AS cursor_ms
    FROM log_cursors
),
distinct_messages AS (
    SELECT *, TRY(decode(msg_value)) AS message FROM (SELECT DISTINCT * FROM topic_messages)
),
window_lines AS (
    SELECT partition_no, msg_offset, line_text, TRY_CAST(line_text AS JSON) AS line,
        list_transform(
            json_extract_string(line, ['$.window_start', '$.window_end']),
            lambda it: try_strptime(regexp_extract(it, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')
        ) AS bounds,
        TRY_CAST(regexp_extract(line ->> '$.stat_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS stat_date,
        list_transform(
            json_extract(line, ['$.store_id', '$.user_count']),
            lambda it: TRY_CAST(regexp_extract(it::VARCHAR, '^-?[0-9]+$') AS BIGINT)
        ) AS amounts,
        CASE
            WHEN bounds[1] IS NULL AND (line ->> '$.window_start') IS NOT NULL THEN 'window_start'
            WHEN bounds[2] IS NULL AND (line ->> '$.window_end') IS NOT NULL THEN 'window_end'
            WHEN stat_date IS NULL AND (line ->> '$.stat_date') IS NOT NULL THEN 'stat_date'
            WHEN amounts[1] IS NULL AND (line ->> '$.store_id') IS NOT NULL THEN 'store_id'
            WHEN amounts[2] IS NULL AND (line ->> '$.user_count') IS NOT NULL THEN 'user_count'
        END AS field_name,
        CASE
            WHEN line_text IS NULL THEN 'no_text'
            WHEN json_type(line) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN field_name IS NOT NULL THEN 'bad_field'
        END AS reason
    FROM (
        SELECT *, unnest(coalesce(regexp_split_to_array(message, '\r\n|\r|\n'), [NULL])) AS line_text
        FROM distinct_messages
        WHERE topic = 'cart_window'
    )
    WHERE line_text IS NULL OR regexp_matches(line_text, '[^ \t]')
),
window_rows AS (
    SELECT partition_no, msg_offset, bounds[1] AT TIME ZONE 'UTC' AS window_start,
        bounds[2] AT TIME ZONE 'UTC' AS window_end, stat_date, amounts[1] AS store_id, amounts[2] AS user_count
    FROM window_lines
    WHERE reason IS NULL
)
