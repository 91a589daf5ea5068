SELECT db_name, table_name, count(*) AS record_count, count(DISTINCT key_text) AS row_count,
    count(*) FILTER (is_overtaken) AS overtaken_count,
    count(*) FILTER (is_overtaken AND is_last_arrival) AS wrong_row_count,
    max(floor(epoch_us(received_at) * 0.001)::BIGINT - capture_ms) AS max_delay_ms
FROM (
    SELECT *, max(place) OVER arrivals > place AS is_overtaken, lead(record_no) OVER arrivals IS NULL AS is_last_arrival
    FROM row_changes
    WHERE key_text IS NOT NULL
    WINDOW arrivals AS (PARTITION BY db_name, table_name, key_text ORDER BY record_no)
)
GROUP BY ALL
