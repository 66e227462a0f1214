SELECT stt, date, client_code, client_type, amount, 'kept' AS action
FROM receipt_ledger ANTI JOIN staged_override USING (stt)
UNION ALL
SELECT stt, date, client_code, client_type, amount,
    if(stt IN (SELECT stt FROM receipt_ledger), 'replaced', 'inserted')
FROM {{current_rows}}
WHERE feed = 2
