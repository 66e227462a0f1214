WITH reported AS (
    SELECT date, sum(debit)::BIGINT AS reported_debit, sum(credit)::BIGINT AS reported_credit
    FROM {{billing_summary}}
    GROUP BY date
)
SELECT date, sum(amount) AS ledger_total, reported_debit, reported_credit,
    sum(if(client_type = 'C', amount, 0)) - reported_debit AS cut_debit,
    sum(if(client_type = 'V', amount, 0)) - reported_credit AS cut_credit,
    count(*) FILTER (client_type NOT IN ('C', 'V')) AS unknown_count,
    sum(if(client_type IN ('C', 'V'), 0, amount)) AS unknown_total
FROM receipt_ledger JOIN reported USING (date)
GROUP BY date, reported_debit, reported_credit
