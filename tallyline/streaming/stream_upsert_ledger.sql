WITH applied AS (
    SELECT stt, date, client_code, client_type, amount, line_id
    FROM {{current_lines}}
    WHERE feed = 2
)
SELECT * FROM applied
UNION ALL BY NAME
SELECT * FROM receipt_ledger ANTI JOIN applied USING (stt)
