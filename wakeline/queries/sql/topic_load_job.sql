SELECT window_rows.*
FROM window_rows
LEFT JOIN (SELECT * FROM topic_offsets WHERE topic = 'cart_window') USING (partition_no)
WHERE start_offset IS NULL OR msg_offset >= start_offset
