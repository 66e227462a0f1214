WITH totals AS (
    SELECT month, client_code, unnest(['debit', 'credit']) AS side, unnest([debit, credit]) AS total
    FROM {{client_months}}
)
SELECT month, side,
    (row_number() OVER (PARTITION BY month, side ORDER BY total DESC, client_code))::INT AS place,
    client_code, total, total / sum(total) OVER (PARTITION BY month, side) AS share
FROM totals
WHERE total > 0
QUALIFY place <= 10
