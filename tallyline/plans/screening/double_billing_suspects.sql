SELECT *, lag(stt) OVER charge AS previous_stt, lag(date) OVER charge AS previous_date
FROM receipt_ledger
WHERE client_type IN ('C', 'V') AND amount <> 0
WINDOW charge AS (PARTITION BY client_code, client_type, amount ORDER BY date, stt)
QUALIFY date - previous_date <= 1
