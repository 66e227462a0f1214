WITH receipts AS (SELECT * FROM receipt_ledger)
SELECT * FROM {{summary_of_receipts}}
