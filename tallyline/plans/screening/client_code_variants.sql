WITH codes AS (
    SELECT client_code, upper(regexp_replace(client_code, '[^A-Za-z0-9]', '', 'g')) AS plain_code,
        count(*) AS stt_count
    FROM receipt_ledger
    GROUP BY ALL
)
SELECT client_code, plain_code,
    first(client_code) OVER (PARTITION BY plain_code ORDER BY stt_count DESC, client_code)
        AS main_code,
    stt_count
FROM codes
WHERE plain_code <> ''
QUALIFY count(*) OVER (PARTITION BY plain_code) > 1
