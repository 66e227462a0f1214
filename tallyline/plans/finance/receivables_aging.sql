-- Walks through each client's charges from the oldest, using up its payments on the way.
WITH days AS (
    SELECT client_code, date, debit - credit AS net,
        greatest(debit, 0) - least(credit, 0) AS charge,
        greatest(credit, 0) - least(debit, 0) AS payment
    FROM {{billing_summary}}
    WHERE date <= '2024-01-31'
), unsettled AS (
    SELECT client_code, net, DATE '2024-01-31' - date AS age,
        greatest(0, least(charge,
            sum(charge) OVER (PARTITION BY client_code ORDER BY date)
                - sum(payment) OVER (PARTITION BY client_code))) AS open
    FROM days
)
SELECT client_code, sum(net)::BIGINT AS balance,
    sum(if(age <= 30, open, 0))::BIGINT AS open_0_30,
    sum(if(age BETWEEN 31 AND 60, open, 0))::BIGINT AS open_31_60,
    sum(if(age BETWEEN 61 AND 90, open, 0))::BIGINT AS open_61_90,
    sum(if(age > 90, open, 0))::BIGINT AS open_over_90
FROM unsettled
GROUP BY client_code
