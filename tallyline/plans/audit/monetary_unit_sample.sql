WITH totalled AS (
    SELECT *, sum(abs(amount)) OVER (ORDER BY stt) AS running_total
    FROM receipt_ledger
    WHERE client_type IN ('C', 'V')
)
SELECT *,
    ((floor(running_total)::HUGEINT + 2500000) // 5000000
        - (floor(running_total - abs(amount))::HUGEINT + 2500000) // 5000000)::BIGINT AS hits
FROM totalled
WHERE hits > 0
