WITH lines AS (
    SELECT *, date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 3 DAY AS closed_at
    FROM {{kept_lines}}
)
SELECT feed, line_id, stt, date, client_code, client_type, amount,
    (received_at::DATE - closed_at::DATE)::INT AS days_late
FROM lines
WHERE received_at >= closed_at
