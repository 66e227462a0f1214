SELECT file_id, record_no, feed, stt, date, client_code, client_type, amount FROM {{kept_records}}
