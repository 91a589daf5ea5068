SELECT to_timestamp((commit_ms // 900000 - slides_back) * 900) AS window_start, db_name, table_name,
    count(*) FILTER (op = 'c') AS insert_count, count(*) FILTER (op = 'u') AS update_count,
    count(*) FILTER (op = 'd') AS delete_count
FROM (SELECT *, unnest([0, 1, 2, 3]) AS slides_back FROM edits)
GROUP BY ALL
