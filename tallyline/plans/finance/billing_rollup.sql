WITH daily AS {{billing_summary}},
levels AS (
    SELECT 'day' AS level, date AS period, NULL AS client, * FROM daily
    UNION ALL SELECT 'month', date_trunc('month', date)::DATE, NULL, * FROM daily
    UNION ALL SELECT 'client', NULL, client_code, * FROM daily
    UNION ALL SELECT 'total', NULL, NULL, * FROM daily
)
SELECT level, period, client AS client_code, sum(stt_count)::BIGINT AS stt_count,
    sum(debit)::BIGINT AS debit, sum(credit)::BIGINT AS credit,
    count(DISTINCT levels.client_code) AS n_clients
FROM levels
GROUP BY level, period, client
