WITH withdrawn AS (
    SELECT stt, amount FROM {{current_rows}} WHERE feed = 2 AND staged_at::DATE = '2024-03-11'
), remaining AS (
    SELECT * FROM {{staged_rows}}
    WHERE NOT (feed = 2 AND staged_at::DATE = '2024-03-11')
    QUALIFY row_number() OVER (PARTITION BY stt ORDER BY feed DESC, date DESC, seq DESC) = 1
)
SELECT stt, if(r.feed IS NULL, 'removed', 'restored') AS action, w.amount AS withdrawn_amount,
    r.date, r.client_code, r.client_type, r.amount
FROM withdrawn w LEFT JOIN remaining r USING (stt)
