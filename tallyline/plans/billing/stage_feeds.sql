SELECT feed, stt, date, client_code, client_type, amount FROM {{staged_rows}}
UNION ALL
SELECT feed, stt, date, client_code, client_type, amount FROM {{kept_lines}}
