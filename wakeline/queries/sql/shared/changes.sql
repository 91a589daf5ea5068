both_logs AS (
    SELECT 'data' AS log_name, record_no, received_at, topic, record_key, envelope FROM change_log
    UNION ALL
    SELECT 'config', min(record_no), NULL, NULL, NULL, envelope FROM route_changes GROUP BY envelope
),
record_documents AS (
    SELECT *, TRY_CAST(envelope AS JSON) AS doc,
        TRY_CAST(TRY_CAST(record_key AS JSON) AS MAP(VARCHAR, VARCHAR)) AS key_image
    FROM both_logs
),
record_fields AS (
    SELECT *, doc ->> '$.op' AS op,
        IF(json_type(doc, '$.source.db') = 'VARCHAR', doc ->> '$.source.db', NULL) AS db_name,
        IF(json_type(doc, '$.source.table') = 'VARCHAR', doc ->> '$.source.table', NULL) AS table_name,
        TRY_CAST(regexp_extract(doc ->> '$.source.file', '\.([0-9]{1,18})$', 1) AS BIGINT) AS file_digits,
        list_transform(
            json_extract(doc, ['$.source.pos', '$.source.row', '$.source.ts_ms', '$.ts_ms']),
            lambda number: TRY_CAST(regexp_extract(number::VARCHAR, '^-?[0-9]+$') AS BIGINT)
        ) AS numbers,
        IF(json_type(doc, '$.before') = 'OBJECT', doc -> '$.before', NULL)::MAP(VARCHAR, VARCHAR) AS old_image,
        IF(json_type(doc, '$.after') = 'OBJECT', doc -> '$.after', NULL)::MAP(VARCHAR, VARCHAR) AS new_image,
        list_transform(list_sort(map_entries(key_image)), lambda field: field.value) AS key_values
    FROM record_documents
),
placed_records AS (
    SELECT *, op = 'r' AND (file_digits IS NULL OR numbers[1] IS NULL) AS is_unplaced_read,
        IF(is_unplaced_read, 0, file_digits) AS file_no,
        IF(is_unplaced_read, 0, numbers[1]) AS pos,
        IF(op = 'r', -1, numbers[2]) AS row_no,
        IF(numbers[3] BETWEEN 0 AND 9999999999999, numbers[3], NULL) AS commit_ms,
        IF(numbers[4] BETWEEN 0 AND 9999999999999, numbers[4], NULL) AS capture_ms,
        IF(list_count(key_values) = greatest(len(key_values), 1), array_to_string(key_values, ','), NULL) AS key_text,
        IF(op = 'd', old_image, new_image) AS image,
        list_transform([old_image, new_image], lambda fields: '{' || array_to_string(list_transform(
            list_sort(map_entries(fields)), lambda field: field.key || '=' || coalesce(field.value, 'null')
        ), ', ') || '}') AS image_texts
    FROM record_fields
),
marked_records AS (
    SELECT *, [file_no, pos, row_no] AS place, [0, file_no, pos, row_no, record_no] AS log_order,
        image_texts[1] AS before_text, image_texts[2] AS after_text,
        CASE
            WHEN envelope IS NULL THEN 'no_envelope'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN op IS NULL AND json_type(doc, '$.historyRecord') = 'VARCHAR' THEN NULL
            WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
            WHEN db_name IS NULL OR table_name IS NULL THEN 'bad_source'
            WHEN commit_ms IS NULL OR capture_ms IS NULL THEN 'bad_time'
            WHEN file_no IS NULL OR pos IS NULL OR row_no IS NULL THEN 'bad_position'
            WHEN image IS NULL THEN 'no_image'
        END AS reason,
        CASE WHEN reason IS NOT NULL THEN 'reject' WHEN op IS NULL THEN 'schema_change' ELSE 'row_change' END AS kind
    FROM placed_records
),
parsed_records AS (
    SELECT * FROM marked_records WHERE log_name = 'data'
),
row_changes AS (
    SELECT * FROM parsed_records WHERE kind = 'row_change'
),
distinct_changes AS (
    SELECT *, count(*) OVER same_change AS deliveries
    FROM row_changes
    WINDOW same_change AS (PARTITION BY db_name, table_name, key_text, op, place)
    QUALIFY record_no = min(record_no) OVER same_change
),
edits AS (
    SELECT *, DATE '1970-01-01' + (commit_ms // 86400000)::INT AS commit_day FROM distinct_changes WHERE op <> 'r'
),
followed_changes AS (
    SELECT * FROM row_changes
    WHERE regexp_full_match(db_name, 'shop|shop_[0-9]+')
        AND regexp_full_match(db_name || '.' || table_name, '.*\.(sku|user)_info|shop\.cart_info')
),
config_changes AS (
    SELECT * FROM marked_records WHERE log_name = 'config' AND kind = 'row_change'
)
