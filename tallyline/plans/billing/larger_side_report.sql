-- The report per moment and client, counting the larger side, of a relation `receipts`.
WITH sides AS (
    SELECT billed_at, client_code, client_type, count(*) AS n, trunc(sum(amount))::BIGINT AS total
    FROM receipts
    WHERE client_type IN ('C', 'V')
    GROUP BY ALL
)
SELECT billed_at, client_code, max(n) AS stt_count,
    coalesce(max(total) FILTER (client_type = 'C'), 0) AS debit,
    coalesce(max(total) FILTER (client_type = 'V'), 0) AS credit
FROM sides
GROUP BY ALL
