SELECT topic, partition_no, start_offset, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (NOT is_pending) AS skipped_count, count(*) FILTER (is_pending) AS pending_count,
    coalesce(sum(octet_length(msg_value)) FILTER (is_pending), 0)::BIGINT AS pending_bytes,
    min(sent_at) FILTER (is_pending) AS oldest_pending
FROM (
    SELECT *, msg_offset >= coalesce(start_offset, msg_offset) AS is_pending
    FROM distinct_messages FULL JOIN topic_offsets USING (topic, partition_no)
)
GROUP BY ALL
