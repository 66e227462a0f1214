WITH applied AS (
    SELECT stt, date, client_code, client_type, amount FROM {{current_lines}} WHERE feed = 2
), receipts AS (
    SELECT * FROM receipt_ledger ANTI JOIN applied USING (stt)
    UNION ALL BY NAME
    SELECT * FROM applied
), touched_groups AS (
    SELECT date, client_code, true AS touched FROM applied
    UNION
    SELECT date, client_code, true FROM receipt_ledger SEMI JOIN applied USING (stt)
)
SELECT date, client_code, stt_count, debit, credit, coalesce(touched, false) AS touched
FROM {{summary_of_receipts}} LEFT JOIN touched_groups USING (date, client_code)
