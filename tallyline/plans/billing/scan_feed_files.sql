SELECT file_id, record_no, stt, date, client_code, client_type, amount FROM {{file_records}}
