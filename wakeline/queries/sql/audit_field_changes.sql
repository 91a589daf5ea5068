SELECT record_no, field_name, db_name, table_name, key_text,
    old_image[field_name] AS old_value, new_image[field_name] AS new_value, commit_ms
FROM (
    SELECT *, unnest(list_distinct(map_keys(old_image) || map_keys(new_image))) AS field_name
    FROM edits
    WHERE op = 'u' AND old_image IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
