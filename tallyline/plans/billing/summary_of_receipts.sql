-- The billing summary of a relation `receipts`.
SELECT date, client_code,
    count(DISTINCT stt) AS stt_count,
    trunc(sum(if(client_type = 'C', amount, 0)))::BIGINT AS debit,
    trunc(sum(if(client_type = 'V', amount, 0)))::BIGINT AS credit
FROM receipts
GROUP BY date, client_code
