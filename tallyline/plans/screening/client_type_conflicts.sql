WITH habits AS (
    SELECT client_code, client_type AS usual_type, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY client_code) AS n_all
    FROM receipt_ledger
    GROUP BY client_code, client_type
)
SELECT stt, date, client_code, client_type, amount, usual_type, n / n_all AS usual_share
FROM receipt_ledger JOIN habits USING (client_code)
WHERE usual_type IN ('C', 'V') AND n_all >= 20 AND 10 * n >= 9 * n_all AND client_type <> usual_type
