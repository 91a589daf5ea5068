WITH linked AS (
    SELECT *, lag(op, 1, 'd') OVER chain AS previous_op, lag(record_no) OVER chain AS previous_record_no,
        lag(new_image) OVER chain AS previous_image
    FROM (SELECT * FROM distinct_changes WHERE key_text IS NOT NULL UNION ALL BY NAME SELECT * FROM snapshot_reads)
    WINDOW chain AS (PARTITION BY db_name, table_name, key_text ORDER BY log_order)
),
compared AS (
    SELECT *, list_filter(
        list_sort(map_keys(old_image)),
        lambda name: map_contains(previous_image, name) AND old_image[name] IS DISTINCT FROM previous_image[name]
    ) AS differing
    FROM linked
    WHERE op <> 'r'
)
SELECT record_no, db_name, table_name, key_text,
    CASE
        WHEN op = 'c' THEN IF(previous_op <> 'd', 'insert_over_row', NULL)
        WHEN previous_op = 'd' THEN 'missing_row'
        WHEN len(differing) > 0 THEN 'image_mismatch'
    END AS problem,
    previous_record_no, IF(problem = 'image_mismatch', array_to_string(differing, ','), NULL) AS field_names
FROM compared
WHERE problem IS NOT NULL
