SELECT record_no, kind, reason FROM parsed_records
