SELECT date, client_code, client_type, sum(amount) AS total_amount, count(*) AS stt_count
FROM receipt_ledger
GROUP BY ALL
