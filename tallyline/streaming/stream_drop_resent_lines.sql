SELECT DISTINCT feed, stt, date, client_code, client_type, amount FROM {{kept_lines}}
