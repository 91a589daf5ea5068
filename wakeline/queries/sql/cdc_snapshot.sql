SELECT db_name, table_name, key_text, op,
    '{' || string_agg(field.key || '=' || coalesce(field.value, 'null'), ', ' ORDER BY field.key) || '}' AS after_text
FROM (SELECT *, unnest(map_entries(new_image)) AS field FROM snapshot_reads)
GROUP BY ALL
