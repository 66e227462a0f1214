WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY stt ORDER BY feed DESC, date DESC, line_id DESC) AS place
    FROM {{kept_lines}}
), fallbacks AS (
    SELECT stt, arg_min(amount, place) AS fallback_amount FROM ranked WHERE NOT zeroed GROUP BY stt
)
SELECT feed, line_id, stt, client_code, raw.amount AS raw_amount, place = 1 AS billed,
    fallback_amount
FROM ranked LEFT JOIN fallbacks USING (stt)
WHERE zeroed
