WITH months AS {{client_months}},
opened AS (
    SELECT *,
        (SELECT coalesce(sum(debit - credit), 0)::BIGINT FROM months earlier
         WHERE earlier.client_code = m.client_code AND earlier.month < m.month) AS opening_balance
    FROM months m
)
SELECT *, opening_balance + debit - credit AS closing_balance FROM opened
