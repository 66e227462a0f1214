-- The whole report, rebuilt for each `as_of` of a relation `moments`.
WITH winners AS (
    SELECT * FROM moments JOIN {{staged_rows}} ON staged_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, stt ORDER BY feed DESC, date DESC, seq DESC) = 1
)
SELECT as_of, date, client_code, count(*) AS stt_count,
    trunc(sum(if(client_type = 'C', amount, 0)))::BIGINT AS debit,
    trunc(sum(if(client_type = 'V', amount, 0)))::BIGINT AS credit
FROM winners
GROUP BY ALL
