SELECT file_id, record_no, feed, stt, billed_at, client_code, client_type, amount, remark
FROM {{kept_records}}
