WITH totals AS {{totals_by_type}}
SELECT date, client_code,
    coalesce(c.stt_count, 0) AS debit_count,
    coalesce(v.stt_count, 0) AS credit_count,
    greatest(c.stt_count, v.stt_count) AS stt_count,
    trunc(coalesce(c.total_amount, 0))::BIGINT AS debit,
    trunc(coalesce(v.total_amount, 0))::BIGINT AS credit
FROM (SELECT * FROM totals WHERE client_type = 'C') c
FULL JOIN (SELECT * FROM totals WHERE client_type = 'V') v USING (date, client_code)
