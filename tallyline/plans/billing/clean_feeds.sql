SELECT feed, line_id, stt, billed_at, date, client_code, client_type, amount FROM {{kept_lines}}
