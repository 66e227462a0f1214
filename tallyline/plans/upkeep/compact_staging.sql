SELECT feed, stt, date, client_code, client_type, amount, seq, staged_at,
    count(*) OVER (PARTITION BY feed, stt) - 1 AS rows_removed
FROM {{staged_rows}}
QUALIFY row_number() OVER (PARTITION BY feed, stt ORDER BY date DESC, seq DESC) = 1
