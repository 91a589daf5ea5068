SELECT record_no, reason, envelope FROM parsed_records WHERE kind = 'reject'
