WITH staged AS {{staged_rows}}, closed AS (
    SELECT stt, date, client_code, client_type, amount
    FROM staged
    QUALIFY row_number() OVER (PARTITION BY stt ORDER BY feed DESC, date DESC, seq DESC) = 1
        AND date < '2024-03-01'
)
SELECT if(feed = 1, 'staged_base', 'staged_override') AS source,
    stt, date, client_code, client_type, amount, seq, staged_at
FROM staged ANTI JOIN closed USING (stt)
UNION ALL BY NAME
SELECT 'receipt_ledger' AS source, * FROM receipt_ledger ANTI JOIN closed USING (stt)
UNION ALL BY NAME
SELECT 'receipt_ledger' AS source, * FROM closed
