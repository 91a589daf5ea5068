SELECT partition_no, msg_offset, sent_at, message FROM distinct_messages WHERE topic = 'app_log'
