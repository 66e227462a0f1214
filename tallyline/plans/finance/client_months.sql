-- The daily summary added up per client and month.
SELECT client_code, date_trunc('month', date)::DATE AS month, count(*) AS billed_days,
    sum(stt_count)::BIGINT AS stt_count, sum(debit)::BIGINT AS debit, sum(credit)::BIGINT AS credit
FROM {{billing_summary}}
GROUP BY ALL
