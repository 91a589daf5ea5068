SELECT topic, partition_no, previous + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - 1 - previous AS missing_count
FROM (
    SELECT *, lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) AS previous
    FROM topic_messages
)
WHERE missing_count > 0
