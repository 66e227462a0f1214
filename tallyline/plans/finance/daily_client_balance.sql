WITH daily AS {{billing_summary}},
calendar AS (
    SELECT client_code,
        unnest(generate_series(
            greatest(min(date), DATE '2023-12-01'), DATE '2024-01-31', INTERVAL 1 DAY))::DATE AS day
    FROM daily
    GROUP BY client_code
)
SELECT client_code, day AS date,
    sum(if(daily.date = day, debit - credit, 0))::BIGINT AS net,
    sum(debit - credit)::BIGINT AS balance,
    sum(if(daily.date > day - 7, debit - credit, 0))::BIGINT AS net_7d,
    sum(if(daily.date > day - 7, stt_count, 0))::BIGINT AS stt_count_7d
FROM calendar JOIN daily USING (client_code)
WHERE daily.date <= day
GROUP BY client_code, day
