SELECT stt, date, client_code, client_type, amount, feed
FROM {{current_rows}}
WHERE feed = 2 OR stt NOT IN (SELECT stt FROM staged_override)
